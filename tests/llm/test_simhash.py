"""Tests for SimHash fingerprints and the trie join against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casetide.llm import hamming_trie
from casetide.llm.hamming_trie import find_close_pairs, build_hamming_edges
from casetide.llm.queries import find_simhash_groups
from casetide.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    with_duplicate_groups,
)
from casetide.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    lower_ascii,
    prose,
    min_node_by_component,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import settings


def plain_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(keys, max_distance):
    pairs = combinations(range(len(keys)), 2)
    return {(a, b) for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= max_distance}


def generate_clustered_keys(count):
    """Return sorted, distinct 64-bit keys, most within a small Hamming distance of another key."""
    rng = random.Random(count)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        is_near = rng.random() < 0.8
        keys.append(rng.choice(keys) ^ flip_mask if is_near else rng.getrandbits(64))
    return sorted(set(keys))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_single_trie_finds_pairs_close_in_upper_bits_exactly_once(
    distance, monkeypatch
):
    monkeypatch.setattr(hamming_trie, "FRONTIER_PAIRS", 200)
    keys = generate_clustered_keys(600)
    root = range(len(keys))
    batches = find_close_pairs(np.array(keys, np.uint64), root, root, distance)
    result = [pair for a, b in batches for pair in zip(a.tolist(), b.tolist())]
    close_pairs = find_pairs_within_distance(keys, distance)
    assert len(result) == len(set(result))
    assert (
        close_pairs
        & find_pairs_within_distance([key >> 32 for key in keys], distance // 2)
        <= set(result)
        <= close_pairs
    )


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(3, 100_000), (4, 100_000), (3, 45)]
)
def test_trie_join_components_match_brute_force_at_any_depth(
    spark, distance, task_rows
):
    keys = generate_clustered_keys(400)
    signed_keys = np.array(keys, np.uint64).view(np.int64)
    keys_df = materialize(table(spark, enumerate(signed_keys), "id bigint, key bigint"))
    with settings(spark, {"spark.casetide.hotKeyRows": task_rows}):
        edges = build_hamming_edges(keys_df, distance).collect()
    assert min_node_by_component([], edges) == min_node_by_component(
        [], find_pairs_within_distance(keys, distance)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, "Æble og PÆRE"), (2, "one")])
    hashes_df = docs.select(
        fingerprint("text"), F.xxhash64(F.translate("text", "PRE", "pre"))
    )
    assert all(actual == expected for actual, expected in hashes_df.collect())


def test_query_matches_brute_force(spark, tmp_path):
    base = prose("base", 900)
    texts = [*EDGE_CASE_TEXTS, prose("long", 70_000), base.upper(), *[base] * 50]
    texts += [f"{base} {prose(n, n)}" for n in range(1, 30)] + [
        prose(n, 40) for n in range(40)
    ]
    corpus = write_corpus(tmp_path, documents=documents(spark, enumerate(texts)))
    keys = list(map(plain_fingerprint, texts))
    groups = min_node_by_component(
        range(len(keys)), find_pairs_within_distance(keys, 3)
    )
    expected = [
        (doc_id, f"{key:016x}", groups[doc_id]) for doc_id, key in enumerate(keys)
    ]
    assert sorted(find_simhash_groups(spark, corpus).collect()) == expected
    assert len(set(groups.values())) < len(set(keys))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, None),
        (2, ""),
        *[(5, "a b c")] * 3,
        (6, "A  b c"),
        (None, "a b c"),
        (7, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    assert_columns_preserved(deduplicated := drop_near_duplicates(docs).collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter([2, 5, None, 7])
    groups = with_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert len(groups) == len(rows) and dict(groups) == {
        2: 2,
        3: 2,
        5: 5,
        6: 5,
        None: None,
        7: 7,
    }


def test_deduplication_keeps_unrelated_texts_with_same_id(spark):
    first = prose("first", 60)
    second = prose("second", 60)
    docs = documents(spark, [(1, first), (1, second), (2, first), (3, second)])
    deduplicated = drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(deduplicated) == sorted([(1, first), (1, second)])


def test_empty_input_produces_no_groups(spark):
    assert with_duplicate_groups(documents(spark, [])).isEmpty()
