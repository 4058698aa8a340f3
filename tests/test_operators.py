"""Check distributed operators against brute-force results and verify their skew handling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from casetide.operators import narrowing, schedule, spelling
from casetide.operators.frames import literal_table
from casetide.operators.graph import resolve_chains, group_by_shared_links
from casetide.operators.skew import find_hot_keys, join_to_unique, left_join_salted
from casetide.operators.spelling import find_one_edit_pairs
from casetide.operators.timeline import Timeline, numbered
from casetide.plans.replay import missed_late_cases
from casetide.plans.replay_sql import MISSED_LATE_CASES
from casetide.plans.report import case_detail_join
from casetide.sources.folders import materialize
from tests.support import (
    assert_matches_sql,
    case,
    collect_sorted_column,
    field,
    find_connected_components,
    info,
    get_query_plan,
    collect_row_counts,
    settings,
    measure_shuffle_bytes,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a 3,000-row DataFrame where two thirds share key 0 and the rest have unique keys."""
    with settings(spark, NO_COALESCE_SETTINGS):
        yield materialize(
            spark.range(3_000).selectExpr("if(id % 3 = 1, id, 0) AS key", "id")
        )


def largest_task_share(df):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count(F.struct("*")).alias("n")
    )
    sizes = collect_sorted_column(partition_counts, "n")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how):
    keys = [None] * 20 + [1] * 20 + [2] * 20 + [3, 3, 4]
    fact_df = materialize(literal_table(spark, enumerate(keys), "id int, key int"))
    lookup_df = literal_table(
        spark, [(None, "-"), (1, "a"), (3, "c"), (5, "e")], "key int, x string"
    )
    assert find_hot_keys(fact_df, "key") == {None: 20, 1: 20, 2: 20}
    expected = collect_row_counts(fact_df.join(lookup_df, "key", how))
    assert (
        collect_row_counts(join_to_unique(fact_df, lookup_df, "key", how)) == expected
    )


def test_hot_key_threshold_is_halved_when_rows_are_held_twice(spark, as_if_large):
    df = materialize(literal_table(spark, zip([1] * 8 + [2] * 4 + [3] * 3), "key int"))
    assert find_hot_keys(df, "key") == {1: 8}
    assert find_hot_keys(df, "key", times_held=2) == {1: 8, 2: 4}


def test_skew_joins_spread_hot_key_across_partitions(spark, skewed):
    lookup_df = materialize(spark.range(3_000).selectExpr("id AS key", "-id AS x"))
    assert largest_task_share(lookup_df.join(skewed, "key")) > 0.6
    assert largest_task_share(join_to_unique(skewed, lookup_df, "key")) < 0.4
    salted_df = left_join_salted("key", lookup_df, skewed)
    assert largest_task_share(salted_df) < 0.25
    assert collect_row_counts(salted_df) == collect_row_counts(
        lookup_df.join(skewed, "key", "left")
    )


def test_highly_compressible_hot_key_is_split_with_default_settings(spark, make_source):
    source = make_source(
        cases=[case("hot"), case("other")],
        case_info=[info("hot", f"Vej {number}") for number in range(50)],
        case_fields=[field("hot", "x")] * 400_000,
    )
    partition_counts = (
        case_detail_join(spark, source).groupBy(F.spark_partition_id()).count()
    )
    sizes = collect_sorted_column(partition_counts, "count")
    assert (
        sum(sizes) == 20_000_001 and len(sizes) > 16 and max(sizes) < 0.15 * sum(sizes)
    )


def test_prefilter_applies_only_to_small_key_sets(spark, skewed, monkeypatch):
    keys_df = literal_table(spark, [(1,), (4,), (4,), (5,), (None,)], "key long")
    (filtered_df,) = narrowing.prefilter_by_keys(keys_df, ["key"], skewed)
    assert collect_sorted_column(filtered_df, "id") == [1, 4]
    assert "hashpartitioning" not in get_query_plan(filtered_df)

    assert (
        narrowing.prefilter_by_keys(skewed.where("key > 0"), ["key"], skewed)[0]
        is skewed
    )
    monkeypatch.setattr(narrowing, "MAX_WANTED_ROWS", 4)
    assert narrowing.prefilter_by_keys(keys_df, ["key"], skewed)[0] is skewed


def test_timeline_scan_spreads_hot_key_across_partitions(skewed):
    sparse_id = F.expr("if(id % 500 = 0, id, NULL)")
    timeline = Timeline.of(skewed, "key", ["id"])
    scanned_df = timeline.scan(
        {"total": F.col("id")}, {"before": sparse_id}, {"after": sparse_id}
    ).rows
    partition_id = F.spark_partition_id()
    actual = scanned_df.select(
        "key", "id", "total", "before", "after", partition_id
    ).collect()
    assert max(Counter(row[-1] for row in actual).values()) < 900

    ids_by_key = defaultdict(list)
    for key, row_id in skewed.collect():
        ids_by_key[key].append(row_id)
    for key, row_id, total, before, after, _ in actual:
        sparse_values = [other for other in ids_by_key[key] if other % 500 == 0]
        assert total == sum(other for other in ids_by_key[key] if other < row_id)
        assert before == max(
            (other for other in sparse_values if other < row_id), default=None
        )
        assert after == min(
            (other for other in sparse_values if other > row_id), default=None
        )


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = numbered(skewed, ["key", "id"], "place").orderBy("key", "id")
    assert [row.place for row in numbered_df.collect()] == list(range(3_000))


def test_large_schedule_is_joined_without_broadcast(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(schedule, "MAX_BROADCAST_ROWS", 5)
    missed_df = missed_late_cases(spark, awkward)
    assert "Broadcast" not in get_query_plan(missed_df)
    assert_matches_sql(missed_df, awkward, MISSED_LATE_CASES)


def test_resolve_chains_handles_long_chains_and_cycles(spark, either_size):
    links = {node: node + 1 for node in range(70)}
    links |= {100 + step: 100 + (step + 1) % 7 for step in range(7)} | {
        110: 110,
        111: 100,
    }
    links |= dict.fromkeys(range(200, 230), 5)

    def follow_chain(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    resolved_df = resolve_chains(
        literal_table(spark, links.items(), "node int, target int")
    )
    assert collect_row_counts(resolved_df) == Counter(
        (node, *follow_chain(node)) for node in links
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark, either_size):
    rng = random.Random(2)
    edges = {
        (f"path {i + offset:03d}", f"step {i}") for i in range(150) for offset in (0, 1)
    }
    edges |= {(f"star {i}", "centre") for i in range(150)} | {("alone", "own")}
    edges |= {(f"n{rng.randrange(150)}", f"l{rng.randrange(150)}") for _ in range(190)}
    components = defaultdict(set)
    edges_df = literal_table(spark, edges, "node string, link string")
    for node, component_id in group_by_shared_links(edges_df).collect():
        components[component_id].add(node)
    expected = [
        component
        for component in find_connected_components(edges)
        if len(component) > 1
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("most_compared", [0, spelling.MAX_COMPARED_TEXTS])
def test_finds_each_one_edit_pair_exactly_once(spark, monkeypatch, most_compared):
    monkeypatch.setattr(spelling, "MAX_COMPARED_TEXTS", most_compared)

    def generate_deletions(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    def is_one_edit(a, b):
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution or a in generate_deletions(b) or b in generate_deletions(a)
        )

    texts = ["".join(chars) for n in range(5) for chars in product("aø😀", repeat=n)]
    texts += ["ab" * 1_500 + suffix for suffix in ("", "c", "dd")]
    rows = [(text, "same") for text in texts] + [("aa", "other")]
    pairs_df = find_one_edit_pairs(
        literal_table(spark, rows, "word string, place string"), "word", "place"
    )
    actual = Counter(frozenset((a.word, b.word)) for a, b in pairs_df.collect())
    expected = (
        frozenset(pair) for pair in combinations(texts, 2) if is_one_edit(*pair)
    )
    assert actual == Counter(expected)


def test_one_edit_matching_shuffles_small_groups_once(spark, as_if_large):
    df = spark.range(2_000).selectExpr("'word ' || id % 4 AS word", "id div 4 AS place")
    pairs_df = find_one_edit_pairs(df, "word", "place")
    assert measure_shuffle_bytes(pairs_df) <= measure_shuffle_bytes(
        df.repartition("place")
    )
    assert pairs_df.count() == 500 * 6


def test_one_edit_matching_spreads_large_group_across_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "md5(string(id div 2)) || id % 2 AS word", "0 AS place"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        pairs_df = find_one_edit_pairs(df, "word", "place")
        assert pairs_df.count() == 1_500 and largest_task_share(pairs_df) < 0.25


def test_one_edit_matching_handles_edge_cases_in_small_and_large_groups(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(spelling, "MAX_COMPARED_TEXTS", 5)
    words = [None, "", "a", "ab", "ab"]
    places = ["", *map(str, range(20))]
    rows = [
        *product(words, [None, *places]),
        *product(["xxx", "yyy", "zzz"], places[:10]),
    ]
    pairs_df = find_one_edit_pairs(
        literal_table(spark, rows, "word string, place string"), "word", "place"
    )
    actual = Counter(
        (a.place, b.place, *sorted([a.word, b.word])) for a, b in pairs_df.collect()
    )
    expected = [("", "a"), ("a", "ab"), ("a", "ab")]
    assert actual == Counter(
        (place, place, *pair) for place in places for pair in expected
    )
