"""Chain resolution and connected components for links between cases, at any depth.

Both algorithms run to convergence, with an iteration count logarithmic in the longest path. Each
iteration is materialized, so losing an executor costs at most part of one iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.operators.frames import union_by_name
from casetide.operators.skew import find_hot_keys, join_to_unique
from casetide.sources.folders import materialize


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``target``. ``links_df`` must have one row per node.

    Returns ``node``, the final ``target`` and the number of ``hops``; the last two are null if the
    path never terminates. Each iteration doubles the distance covered by unresolved paths (pointer
    jumping). While any finite path is unresolved, the one closest to its end resolves in the next
    iteration, so once an iteration resolves none, all remaining paths lead into cycles.
    """
    links_df = materialize(links_df)
    non_terminal_df = links_df.selectExpr("node AS target", "true AS goes_on")
    first_hops_df = join_to_unique(links_df, non_terminal_df, "target", "left")
    paths_df = materialize(
        first_hops_df.selectExpr("node", "target", "1L hops", "goes_on IS NULL ended")
    )
    resolved_dfs = []
    while not (newly_resolved_df := paths_df.where("ended")).isEmpty():
        successors_df = union_by_name([paths_df, *resolved_dfs]).selectExpr(
            "node AS target", "struct(*) AS ahead"
        )
        extended_df = join_to_unique(
            paths_df.where("NOT ended"), successors_df, "target"
        )
        paths_df = materialize(
            extended_df.selectExpr(
                "node", "ahead.target", "hops + ahead.hops AS hops", "ahead.ended"
            )
        )
        resolved_dfs.append(newly_resolved_df)
    return union_by_name(
        [*resolved_dfs, newly_resolved_df, paths_df.select("node")]
    ).drop("ended")


def group_by_shared_links(members_df: DataFrame) -> DataFrame:
    """Group ``node`` values that share a ``link``, directly or transitively.

    Returns ``node`` and ``leader``, a representative of its component. Isolated nodes are omitted.
    """
    members_df = materialize(members_df)
    # Connect each link's members to one hub, which needs only one edge per member.
    hubs_df = members_df.groupBy("link").agg(
        F.min_by("node", _random_rank("node", 0)).alias("b")
    )
    return label_components(
        join_to_unique(members_df, hubs_df, "link").withColumnRenamed("node", "a")
    )


def label_components(
    edges_df: DataFrame,
    max_remaining_edges: int = 0,
    label_remaining: Callable[[DataFrame], DataFrame] = lambda df: df.toDF(
        "node", "leader"
    ),
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the ``leader`` of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the lowest-ranked of itself and its
    neighbours, shrinking the graph by a constant factor. Once at most ``max_remaining_edges`` are
    left, ``label_remaining`` labels them and the labels are propagated back through the merges.
    """
    edges_df = _materialize_edges(edges_df)
    merges = []
    while edges_df.count() > max_remaining_edges:
        merges.append(_select_leaders(edges_df, len(merges)))
        edges_df = _materialize_edges(_contract_edges(edges_df, merges[-1]))

    components_df = label_remaining(edges_df)
    for merge_df in reversed(merges):
        hot_keys = find_hot_keys(merge_df, "leader")
        final_leaders_df = (
            materialize(components_df) if hot_keys else components_df
        ).toDF("leader", "last_leader")
        joined_df = join_to_unique(
            merge_df, final_leaders_df, "leader", "left", hot_keys
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    return components_df


def _random_rank(node_col: str, iteration: int) -> Column:
    """Return a pseudorandom rank, reused for two iterations so the second collapses any star."""
    return F.xxhash64(F.lit(iteration // 2), node_col)


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    lower_ranked = F.when(
        _random_rank("a", iteration) < _random_rank("b", iteration), F.col("a")
    ).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.expr("explode(array(a, b)) AS node"), lower_ranked.alias("leader")
    )
    leader = F.min_by("leader", _random_rank("leader", iteration))
    return materialize(candidates_df.groupBy("node").agg(leader.alias("leader")))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges_df.selectExpr("*", "explode(array(a, b)) AS node"), "node"
    )
    for endpoint in "ab":
        edges_df = join_to_unique(
            edges_df,
            leaders_df.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            hot=hot_keys,
        )
    return edges_df.selectExpr("leader_a AS a", "leader_b AS b")


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())
