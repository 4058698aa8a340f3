"""Near-duplicate embedding detection with cross-polytope LSH and exact cosine verification.

Identical vectors are hashed once, and oversized buckets are split into tiles of bounded size.
Instead of emitting every matching pair, a tile emits each vector's link count and a spanning forest.

Each vector belongs to dozens of tiles and has no match in most of them, so only its quantized
sketch, an eighth of the size, is shuffled to every tile. The full vector is joined in only where
the sketches cannot rule out a match.

Large clusters of near-duplicates also skip pairwise comparison. Vectors within half the maximum
angle of a centroid all match each other, so they form a *clique* whose links are simply counted.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casetide.llm.components import UnionFind, find_connected_components
from casetide.llm.cross_polytope import CrossPolytopeLSH
from casetide.llm.rows import with_fields
from casetide.llm.sketches import dequantize_vectors, quantize_vectors
from casetide.llm.tasks import ship_package
from casetide.operators.frames import union_by_name
from casetide.operators.narrowing import prefilter_by_keys
from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize
from casetide.sources.tables import Table

MIN_WIDTH = 16
MIN_BITS = 7
HOMES_PER_BUCKET = 256
CROWD_ROWS = 64
TILE = ("length", "bucket", "low", "high")
ROUNDING_MARGIN = 1e-9
HASHES = pa.struct(
    {"buckets": pa.list_(pa.int64()), "sketch": pa.binary(), "error": pa.float32()}
)

LINKS = Table("links", {"node": "bigint", "root": "bigint", "links": "bigint"})
"""A partial link count for a vector, and the root node that those links connect it to."""

HashFamilies = Mapping[int, CrossPolytopeLSH]
"""LSH families keyed by padded vector width."""


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99999,
    probes: int = 4,
    slice_rows: int = 2_048,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per id with ``n_links``, ``component_id`` (minimum reachable id) and ``kept``.

    Pairs below ``min_cosine``, evaluated in double precision, are never linked. Pairs at the
    threshold are found with probability ``recall``, more similar pairs with higher probability, and
    identical vectors always. The bucket and hash table counts scale with the input, so these
    guarantees hold at any size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different lengths. Duplicate ids are reduced to their largest valid vector.
    Null ids produce a single row without links. Other columns are ignored, and empty input produces
    no rows. The vectors are scanned twice, so materialize them first if they are costly to compute.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must be in (0, 1] and the recall in (0, 1)")
    ship_package(embeddings.sparkSession)

    rows = embeddings.select(
        F.col(id_column).cast("long"), _valid_vector_or_null(vector)
    ).toDF("id", "vector")
    rows = _deduplicate_by_id(rows).withColumn(
        "content", _content_hash(F.col("vector"))
    )
    metadata = materialize(
        rows.selectExpr("id", "content", "array_size(vector) AS length")
    )
    distinct_vectors = (
        rows.where("vector IS NOT NULL")
        .groupBy("content", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )

    families = _build_hash_families(metadata, min_cosine, recall, probes)
    hashed = materialize(_with_hashes(distinct_vectors, families))
    centroids = _find_dense_cluster_centroids(
        hashed, probes, min(slice_rows, CROWD_ROWS)
    )
    cliques = _build_clique_edges(hashed, centroids, families, min_cosine)
    sketches = hashed.drop("content", "copies", "vector")
    tiles = _assign_tiles(
        join_lookup(sketches, cliques.select("node", "root"), "node", "left"),
        slice_rows,
    )
    candidates = _lookup_vectors(_screened(tiles, families, min_cosine), hashed)
    edges = materialize(_verified(candidates, families, min_cosine)).unionByName(
        cliques
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        edges.selectExpr("node AS a", "root AS b")
    ).join(link_counts, "node")
    duplicates = hashed.join(components, "node", "left").where(
        "copies > 1 OR links > 0"
    )
    duplicates = duplicates.selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    return join_lookup(metadata, materialize(duplicates), "content", "left").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component_id, id) AS component_id"),
        F.expr("coalesce(component_id = id, true) AS kept"),
    )


def _valid_vector_or_null(vector: str) -> Column:
    """Return the vector if it is non-zero and all its elements are finite, otherwise null."""
    values = F.col(vector).cast("array<double>")
    max_abs = F.greatest(F.array_max(values), -F.array_min(values))
    # A null element makes array_contains return null, so this check rejects those vectors too.
    has_no_nan = ~F.array_contains(values, math.nan)
    return F.when(has_no_nan & (max_abs > 0) & (max_abs < math.inf), F.col(vector))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the largest ``vector`` per ``id``. Null ids collapse to one row with a null vector.

    Ids are counted first to avoid shuffling vectors whose id is already unique.
    """
    duplicate_ids = materialize(
        rows.groupBy("id").count().where("count > 1 OR id IS NULL").select("id")
    )
    if duplicate_ids.isEmpty():
        return rows
    unique_rows = join_lookup(rows.where("id IS NOT NULL"), duplicate_ids, "id", "anti")
    duplicates = union_by_name(
        [join_lookup(rows, duplicate_ids, "id", "semi"), duplicate_ids]
    ).groupBy("id")
    return materialize(
        unique_rows.unionByName(duplicates.agg(F.max("vector").alias("vector")))
    )


def _content_hash(vector: Column) -> Column:
    """Compute a 128-bit hash so exact duplicates can be matched without joining on full vectors."""
    halves = (F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (1, 2))
    return F.when(vector.isNotNull(), F.concat_ws(":", *halves))


def _padded_width(length: int) -> int:
    return max(MIN_WIDTH, 1 << (length - 1).bit_length())


def _build_hash_families(
    metadata: DataFrame, cosine: float, recall: float, probes: int
) -> HashFamilies:
    """Build an LSH family per padded width, sized to its vector count. There are under 32 widths."""
    width_bits = F.length(F.bin(F.greatest("length", F.lit(MIN_WIDTH)) - 1))
    by_width = metadata.where("content IS NOT NULL").groupBy(width_bits)
    families = {}
    for exponent, n_vectors in by_width.agg(
        F.approx_count_distinct("content")
    ).collect():
        bits = max(MIN_BITS, (n_vectors // HOMES_PER_BUCKET).bit_length())
        family = CrossPolytopeLSH(1 << exponent, bits, probes)
        families[family.width] = family.calibrated(cosine, recall)
    return families


def _with_hashes(df: DataFrame, families: HashFamilies) -> DataFrame:
    """Add the ``length`` column and the ``HASHES`` fields for each ``vector``."""

    @F.arrow_udf(from_arrow_type(HASHES))
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        hashes = [None] * len(vectors)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            family = families[_padded_width(length)]
            matrix = _to_scaled_matrix(vectors.take(rows))
            results = zip(
                rows, family.buckets(matrix), *quantize_vectors(matrix, family.width)
            )
            for row, buckets, sketch, error in results:
                hashes[row] = buckets.ravel(), sketch.tobytes(), error
        return pa.array(hashes, HASHES)

    return with_fields(
        df.withColumn("length", F.size("vector")), hash_vectors("vector")
    )


def _lookup_vectors(candidates: DataFrame, hashed: DataFrame) -> DataFrame:
    """Join in each ``node``'s vector, buckets and copy count.

    When there are few candidates, prefiltering avoids shuffling the other vectors.
    """
    candidates = materialize(candidates)
    vectors = hashed.select("node", "vector", "buckets", "copies")
    (filtered_vectors,) = prefilter_by_keys(
        candidates.select("node").distinct(), ["node"], vectors
    )
    return candidates.join(filtered_vectors, "node")


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    return hashed.select("*", F.posexplode("buckets").alias("probe", "bucket")).drop(
        "buckets"
    )


def _find_dense_cluster_centroids(
    hashed: DataFrame, probes: int, min_size: int
) -> DataFrame | None:
    """Materialize the ``count`` and ``centre`` of each dense cluster (``crowd``), or return None.

    A dense cluster has at least ``min_size`` vectors with the same primary buckets in the first two
    tables, which is rare for unrelated vectors. It may cover only part of a near-duplicate group,
    but its centroid is close to that of the whole group.
    """
    cluster_key = f"xxhash64(length, buckets[0], get(buckets, {probes})) AS crowd"
    assignments = hashed.selectExpr(cluster_key, "vector")
    clusters = materialize(
        assignments.groupBy("crowd").count().where(F.col("count") >= min_size)
    )
    if clusters.isEmpty():
        return None
    members = join_lookup(assignments, clusters, "crowd").select(
        "crowd", "count", _normalize_vector("vector")
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    centroids = members.groupBy("crowd", "count").agg(mean.alias("centre"))
    centroids = centroids.where("exists(centre, part -> part != 0)")
    return materialize(centroids.select("crowd", "count", _normalize_vector("centre")))


def _build_clique_edges(
    hashed: DataFrame,
    centroids: DataFrame | None,
    families: HashFamilies,
    min_cosine: float,
) -> DataFrame:
    """Build the ``LINKS`` rows for vectors that are close to the same centroid.

    Centroids are hashed like any other vector. Each vector is compared with the centroid of the
    largest cluster in each of its buckets and assigned to the largest one within range. A
    near-duplicate group therefore forms one clique even if its primary buckets differ.
    """
    if centroids is None:
        return LINKS.empty(hashed.sparkSession)
    centroid_buckets = _explode_buckets(
        _with_hashes(centroids.withColumnRenamed("centre", "vector"), families)
    )
    largest_cluster = F.expr("max((count, crowd)).crowd AS crowd")
    centroid_buckets = materialize(
        centroid_buckets.groupBy("bucket").agg(largest_cluster)
    )
    candidates = (
        join_lookup(_explode_buckets(hashed), centroid_buckets, "bucket")
        .select("node", "crowd")
        .distinct()
    )
    candidates = _lookup_vectors(candidates, hashed).select(
        "node", "copies", "crowd", _normalize_vector("vector")
    )

    cosine = F.expr(
        "aggregate(zip_with(vector, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    is_within_radius = cosine >= math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN
    members = join_lookup(candidates, centroids, "crowd").where(is_within_radius)
    members = materialize(members.groupBy("node", "copies").agg(largest_cluster))
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    members_with_totals = join_lookup(members, materialize(totals), "crowd")
    return materialize(
        members_with_totals.selectExpr("node", "root", "n - copies AS links")
    )


def _normalize_vector(name: str) -> Column:
    scale_sql = f"norm -> transform({name}, part -> try_divide(part, norm))"
    return F.expr(
        f"aggregate({name}, 0D, (norm, part) -> hypot(norm, part), {scale_sql}) AS {name}"
    )


def _assign_tiles(hashed: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate each sketch to every tile that includes its slice, in each of its buckets.

    Buckets are split into slices of about ``slice_rows`` rows, with one tile per pair of slices.
    The last slices are reserved for the bucket's largest clique and need no tiles among themselves.
    """
    entries = _explode_buckets(hashed)
    largest_clique = F.expr("max(if(root IS NULL, NULL, (count, root))) AS core")
    oversized_buckets = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n"), largest_clique)
        .where(F.col("n") > slice_rows)
        .selectExpr(
            "bucket",
            "core.root AS core",
            f"ceil((n - coalesce(core.count, 0)) / {slice_rows}) AS n_open",
            f"ceil(core.count / {slice_rows}) AS n_core",
        )
    )
    sliced = (
        join_lookup(entries, materialize(oversized_buckets), "bucket", "left")
        .fillna({"n_open": 1, "n_core": 0})
        .selectExpr(
            "*",
            "if(root = core, n_open + pmod(hash(node), n_core), pmod(hash(node), n_open)) AS slice",
            "posexplode(array_repeat(0, int(n_open + if(root = core, 0, n_core)))) AS (other, _)",
        )
    )
    return sliced.selectExpr(
        *("node", "length", "sketch", "error", "bucket", "probe", "slice"),
        "coalesce(root, node) AS clique",
        "least(slice, other) AS low",
        "greatest(slice, other) AS high",
    )


def _screened(tiles: DataFrame, families: HashFamilies, min_cosine: float) -> DataFrame:
    """Keep rows that may match within their tile and drop the sketches. Has no false negatives."""
    output_schema = tiles.drop("sketch", "error").schema

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tile_batches(batches):
            family = families[_padded_width(tile["length"][0].as_py())]
            errors = tile["error"].to_numpy()
            sketch_bytes = b"".join(tile["sketch"].to_numpy(zero_copy_only=False))
            dequantized = dequantize_vectors(
                np.frombuffer(sketch_bytes, np.uint8).reshape(len(tile), -1)
            )
            max_angles = np.minimum(
                math.acos(min_cosine) + errors + errors.max(), math.pi
            )
            left, right, _ = _find_similar_pairs(
                tile, family, dequantized, np.cos(max_angles)
            )
            if len(left):
                yield tile.select(output_schema.names).take(np.union1d(left, right))

    return _partition_by_tile(tiles).mapInArrow(filter_candidates, output_schema)


def _verified(tiles: DataFrame, families: HashFamilies, min_cosine: float) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tile_batches(batches):
            family = families[_padded_width(tile["length"][0].as_py())]
            if edges := _build_tile_edges(tile, family, min_cosine):
                yield pa.record_batch(edges)

    return _partition_by_tile(tiles).mapInArrow(verify_candidates, LINKS.schema)


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*TILE).sortWithinPartitions("bucket", *TILE)


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input batches must be sorted by tile."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = np.stack([batch[name] for name in TILE], axis=1)
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if buffer and not np.array_equal(keys[start], current_key):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_similar_pairs(
    tile: pa.RecordBatch,
    family: CrossPolytopeLSH,
    vectors: np.ndarray,
    min_cosines: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the rows whose primary bucket is this tile's with all rows in the other slice.

    Returns the indices of primary rows with a match at their own cosine threshold, the indices of
    the rows they match, and a boolean match matrix between the two. Each pair appears once, and
    pairs within a clique are excluded.
    """
    nodes, cliques, slices, probes = (
        tile[name].to_numpy() for name in ("node", "clique", "slice", "probe")
    )
    is_primary = probes % family.probes == 0
    norms = np.linalg.norm(vectors, axis=1)
    primary = np.flatnonzero(is_primary)

    matches = np.empty((len(primary), len(vectors)), bool)
    for start in range(0, len(primary), HOMES_PER_BUCKET):
        rows = primary[start : start + HOMES_PER_BUCKET]
        cosines = vectors[rows] @ vectors.T / np.outer(norms[rows], norms)
        matches[start : start + len(rows)] = cosines >= min_cosines[rows, None]
    matches &= (~is_primary | (nodes[primary, None] < nodes)) & (
        cliques[primary, None] != cliques
    )
    if tile["low"][0] != tile["high"][0]:
        matches &= slices[primary, None] != slices
    left = np.flatnonzero(matches.any(axis=1))
    right = np.flatnonzero(matches.any(axis=0))
    return primary[left], right, matches[np.ix_(left, right)]


def _build_tile_edges(
    tile: pa.RecordBatch, family: CrossPolytopeLSH, min_cosine: float
) -> dict | None:
    """Build the ``LINKS`` rows for a tile using exact cosine similarity.

    A pair can collide in several buckets, so it is counted only in the one with the lowest id.
    """
    vectors = _to_scaled_matrix(tile["vector"])
    left, right, matches = _find_similar_pairs(
        tile, family, vectors, np.full(len(tile), min_cosine)
    )
    if not len(left):
        return None

    bucket = tile["bucket"][0].as_py()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    bucket_ids = (
        tile["buckets"].flatten().to_numpy().reshape(len(tile), family.tables, -1)
    )
    matches &= ~_shares_earlier_bucket(bucket_ids[left], bucket_ids[right], bucket)
    matches &= ~_shares_earlier_bucket(bucket_ids[right], bucket_ids[left], bucket).T

    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for start in range(0, len(left), HOMES_PER_BUCKET):
        rows, cols = np.nonzero(matches[start : start + HOMES_PER_BUCKET])
        endpoints = left[start + rows], right[cols]
        np.add.at(
            link_counts,
            np.concatenate(endpoints),
            copies[np.concatenate(endpoints[::-1])],
        )
        union_find.link(*endpoints)
    linked = np.flatnonzero(link_counts)
    return {
        "node": nodes[linked],
        "root": nodes[union_find.roots[linked]],
        "links": link_counts[linked],
    }


def _shares_earlier_bucket(
    left: np.ndarray, right: np.ndarray, bucket: int
) -> np.ndarray:
    """Flag pairs where the right vector probes a primary bucket of the left below ``bucket``."""
    collisions = np.zeros((len(left), len(right)), bool)
    for table, primary_buckets in enumerate(left[:, :, 0].T):
        earlier = np.flatnonzero(primary_buckets < bucket)
        for probed_buckets in right[:, table].T:
            collisions[earlier] |= primary_buckets[earlier, None] == probed_buckets
    return collisions


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
