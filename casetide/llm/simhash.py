"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casetide.llm.components import find_connected_components
from casetide.llm.hamming_trie import build_hamming_edges
from casetide.llm.rows import pack, unpack
from casetide.llm.tasks import map_texts
from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize

SEED = 42
HASHES_PER_BATCH = (1 << 16) - 1


def with_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keep_text: bool = True,
) -> DataFrame:
    """Add a hex ``fingerprint`` and ``component_id``, the connected component's minimum ``doc_id``.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    search has no false negatives, and fingerprints are deduplicated before it runs.

    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows
    share a component. Rows with a null ``doc_id`` are excluded from matching and have no component.
    Other columns pass through unless an output column overwrites them; ``text`` is retained only if
    ``keep_text`` is set. Empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, keep_text)
    hex_fingerprint = F.lower(F.lpad(F.hex("key"), 16, "0"))
    return unpack(
        grouped, fingerprint=hex_fingerprint, component_id=F.coalesce("group", "id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`with_duplicate_groups`.

    Duplicate rows are reduced to one. If several texts share that id, one row per fingerprint is
    kept, so unrelated texts are not dropped as duplicates. Rows with a null ``doc_id`` are all kept.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, keep_text=True
    )
    representatives = grouped.where("id = group").dropDuplicates(["id", "key"])
    return unpack(grouped.where("group IS NULL").unionByName(representatives))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash, the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency,
    and a text shorter than one shingle is treated as a single shingle. Ties resolve to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(text, "bigint", partial(_simhash, shingle_words=shingle_words))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, keep_text: bool
) -> DataFrame:
    """Return packed rows with ``id``, ``key`` and ``group`` (null for rows with no duplicates)."""
    packed = pack(
        docs, id=F.col("doc_id").cast("long"), key=fingerprint("text", shingle_words)
    )
    if not keep_text:
        packed = packed.withColumn("row", F.col("row").dropFields("text"))
    materialized = materialize(packed)

    valid = materialized.where("id IS NOT NULL")
    keys = materialize(
        valid.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    components = find_connected_components(
        build_hamming_edges(keys, max_distance)
    ).withColumnRenamed("node", "id")
    groups = keys.join(components, "id", "left").where(
        "n > 1 OR component_id IS NOT NULL"
    )
    groups = materialize(
        groups.selectExpr("key", "coalesce(component_id, id) AS group")
    )
    grouped = join_lookup(materialized, groups, "key", "left")
    return grouped.withColumn("group", F.when(F.col("id").isNotNull(), F.col("group")))
