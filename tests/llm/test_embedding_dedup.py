"""Test embedding similarity links and clusters against a brute-force all-pairs comparison."""

from unittest.mock import patch

import numpy as np
import pytest

from casetide.llm import embedding_dedup
from casetide.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from casetide.llm.embedding_dedup import find_embedding_duplicates
from casetide.llm.queries import find_embedding_groups
from casetide.llm.sketches import dequantize_vectors, quantize_vectors
from tests.llm.support import (
    min_node_by_component,
    table,
    with_conflicting_columns,
    write_corpus,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(embeddings):
    return embeddings / np.linalg.norm(embeddings, axis=-1, keepdims=True)


def vectors_at_cosine(rng, unit_vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    cluster_ids = min_node_by_component(
        range(len(vectors)), map(tuple, np.argwhere(np.triu(is_similar, 1)))
    )
    return [
        (i, row.sum() - 1, cluster_ids[i], cluster_ids[i] == i)
        for i, row in enumerate(is_similar)
    ]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(200, 64)))
    chain = [base_vectors[0]]
    for _ in range(12):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = vectors_at_cosine(
        rng, np.tile(base_vectors[1], (150, 1)), np.linspace(0.93, 0.999, 150)[:, None]
    )
    near_threshold = vectors_at_cosine(
        rng, base_vectors[10:40], 0.9001
    ), vectors_at_cosine(rng, base_vectors[40:70], 0.8999)
    duplicates = np.tile(cluster[0], (100, 1)), base_vectors[2:5] * 7
    return rng.permutation(
        np.vstack([base_vectors, chain, cluster, *near_threshold, *duplicates])
    ).astype(np.float32)


def test_transform_matches_hadamard_matrix():
    matrix = np.array([[1.0]])
    for _ in range(5):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert np.array_equal(hadamard_transform(np.eye(32)), matrix)


@pytest.mark.parametrize(("width", "bits"), [(16, 7), (64, 7), (64, 10), (128, 20)])
def test_calibrated_lsh_meets_recall_and_multiprobe_needs_fewer_tables(width, bits):
    rng = np.random.default_rng(4)
    lsh = CrossPolytopeLSH(width, bits, probes=4).calibrated(0.9, 0.99)
    base_vectors = l2_normalize(rng.normal(size=(1_500, width)))
    left = lsh.buckets(base_vectors)
    right = lsh.buckets(vectors_at_cosine(rng, base_vectors, 0.9))

    def collision_rate(a, b):
        return ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(axis=(1, 2)).mean()

    assert collision_rate(left, right) >= 0.985
    assert collision_rate(left, right[::-1]) < 12 * lsh.tables / 2**bits + 0.002
    assert (
        lsh.tables
        < CrossPolytopeLSH(width, bits, probes=1).calibrated(0.9, 0.99).tables
    )


@pytest.mark.parametrize(("length", "width"), [(2, 16), (64, 64), (768, 1_024)])
def test_sketch_angles_stay_within_quantization_error_bounds(length, width):
    def pairwise_angles(embeddings):
        return np.arccos(
            np.clip(l2_normalize(embeddings) @ l2_normalize(embeddings).T, -1, 1)
        )

    rng = np.random.default_rng(6)
    gaussian = rng.normal(size=(100, length))
    heavy_tailed = rng.standard_cauchy((100, length))
    vectors = np.vstack(
        [gaussian, -gaussian, heavy_tailed, np.eye(length)[:20], np.ones(length)]
    )
    sketches, errors = quantize_vectors(vectors, width)
    assert sketches.nbytes == len(vectors) * width // 2 and errors.max() < 0.25
    assert (
        abs(pairwise_angles(dequantize_vectors(sketches)) - pairwise_angles(vectors))
        <= errors[:, None] + errors
    ).all()


def test_only_vectors_with_a_near_neighbor_reach_verification(spark):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [base_vectors, vectors_at_cosine(rng, base_vectors[:10], 0.900001)]
    )
    with patch.object(
        embedding_dedup, "_verified", wraps=embedding_dedup._verified
    ) as verify_spy:
        result_df = find_embedding_duplicates(table(spark, enumerate(vectors), SCHEMA))
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)
    candidate_nodes = {
        node for (node,) in verify_spy.call_args.args[0].select("node").collect()
    }
    assert candidate_nodes == {*range(10), *range(1_000, 1_010)}


def test_query_matches_brute_force(spark, vectors, tmp_path):
    embeddings_df = table(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    result_df = find_embedding_groups(
        spark, write_corpus(tmp_path, embeddings=embeddings_df)
    )
    assert sorted(result_df.collect()) == brute_force_dedup(vectors.astype(float))


def test_tiling_skewed_buckets_neither_drops_nor_duplicates_links(
    spark, vectors, as_if_large
):
    embeddings_df = table(spark, enumerate(vectors.astype(float)), SCHEMA)
    result_df = find_embedding_duplicates(embeddings_df, slice_rows=25)
    assert sorted(result_df.collect()) == brute_force_dedup(vectors.astype(float))


def test_work_scales_linearly_for_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            vectors_at_cosine(rng, np.tile(base_vectors[0], (6_000, 1)), 0.99),
        ]
    )
    with patch.object(
        embedding_dedup, "_screened", wraps=embedding_dedup._screened
    ) as screen_spy:
        result_df = find_embedding_duplicates(
            table(spark, enumerate(vectors), SCHEMA), slice_rows=100
        )
    tiles_df, lsh_by_width, _ = screen_spy.call_args.args
    assert (
        tiles_df.count()
        < 1.5 * len(vectors) * lsh_by_width[64].tables * lsh_by_width[64].probes
    )
    assert dict(result_df.groupBy("n_links").count().collect()) == {
        0: 299,
        6_000: 6_001,
    }
    assert result_df.where("kept").count() == 300


def test_cluster_without_a_common_bucket_forms_one_clique(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MIN_BITS", 21)
    rng = np.random.default_rng(8)
    vectors = vectors_at_cosine(
        rng, np.tile(l2_normalize(rng.normal(size=64)), (1_500, 1)), 0.985
    )
    with patch.object(
        embedding_dedup, "_screened", side_effect=InterruptedError
    ) as screen_mock:
        with pytest.raises(InterruptedError):
            find_embedding_duplicates(
                table(spark, enumerate(vectors), SCHEMA), probes=2, slice_rows=20
            )
    tiles_df = (
        screen_mock.call_args.args[0].select("node", "bucket", "clique").distinct()
    )
    assert tiles_df.groupBy("bucket").count().where(f"count = {len(vectors)}").isEmpty()
    assert tiles_df.select("clique").distinct().collect() == [(0,)]


def test_handles_edge_case_vectors_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 2.0]), (None, None)]
    rows += [(20, [1.0, 2.0])] * 2 + [(21, [1e-200, 2e-200]), (22, [1e200, 2e200])]
    rows += [(30, [1.0, 2.0, 0.0]), (40, [1.0] * 100), (41, [2.0] * 100)]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, rows, SCHEMA), "kept")
    )
    expected = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 30, None]}
    expected |= {20: (2, 20, True), 21: (2, 20, False), 22: (2, 20, False)}
    expected |= {40: (1, 40, True), 41: (1, 40, False)}
    assert {row[0]: row[1:] for row in result_df.collect()} == expected
    assert result_df.count() == len(expected)


def test_duplicate_id_uses_its_largest_valid_vector(spark, as_if_large):
    rows = [(1, [0.0, 1.0]), (1, [1.0, 0.0]), (1, [np.inf, 1.0]), (1, None)]
    rows += [(2, [3.0, 0.1])] * 20
    rows += [(3, [0.0, 1.0]), (4, [-np.inf, 1.0]), (5, [-1.0, 0.0]), (6, [-2.0, -0.0])]
    actual = find_embedding_duplicates(
        table(spark, [*rows, (None, [1.0, 0.0])], SCHEMA)
    ).collect()
    expected = {
        1: (1, 1),
        2: (1, 1),
        3: (0, 3),
        4: (0, 4),
        5: (1, 5),
        6: (1, 5),
        None: (0, None),
    }
    assert {row[0]: row[1:3] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).isEmpty()
