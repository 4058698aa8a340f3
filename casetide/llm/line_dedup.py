"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Two documents overlap if they share a passage: a run of whole lines that meets the minimum word
count. Every passage is hashed and looked up, regardless of its frequency. Each document is aligned
only with the first document containing the passage, so the number of candidate pairs is linear in
the number of lines rather than quadratic.

Pairs are built from sections of a few hundred hashed lines. This bounds the cost per pair even if
one very large document overlaps thousands of others. The text is shuffled once, to apply the edits.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from casetide.llm.patience import find_common_blocks
from casetide.llm.rows import pack, unpack
from casetide.llm.tasks import map_texts
from casetide.operators.skew import find_hot_keys, join_to_unique, join_lookup
from casetide.sources.folders import materialize

DIGEST_BYTES = 16
SECTIONS_SCHEMA = (
    "array<struct<number: int, lines: struct<digests: binary, words: array<int>, "
    "numbers: array<int>>, passages: array<bigint>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting and removing duplicate blocks across documents."""

    block_words: int = 10
    """Minimum word count for a run of lines to be matched and deleted, regardless of frequency."""

    section_lines: int = 256
    """Lines per section, excluding a one-passage overlap that preserves passages at boundaries."""


def delete_common_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove duplicate blocks from ``text``, and add ``n_deleted_lines`` and ``deleted_blocks``.

    Documents are ordered by ``doc_id``. Lines are compared with surrounding whitespace stripped.
    Blank lines are ignored when matching, but are deleted if they fall inside a block. Every
    passage of whole lines with at least ``block_words`` words that appears in an earlier document
    is deleted, even if moved or repeated. The first document containing a line always keeps it.
    Each block records its zero-based ``first_line`` and ``last_line`` and the ``source_id`` it was
    aligned with. Blocks may overlap.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Duplicate rows
    get the same result, since neither is earlier. Rows with a null ``doc_id`` are neither edited
    nor used as a source. Other columns are preserved unless an output column overwrites them. Empty
    input returns no rows.
    """
    sections = _split_into_sections(docs, config)
    blocks = _align_sections(_find_candidate_pairs(sections), sections, config)
    edits = blocks.groupBy("doc").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )

    packed = pack(docs, doc=_document_key())
    joined = packed.join(edits.hint("shuffle_hash"), "doc", "left").selectExpr(
        "*",
        r"if(blocks IS NULL, NULL, split(row.text, '\n')) AS lines",
        "flatten(transform(blocks, block -> sequence(block.first_line, block.last_line))) AS gone",
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), gone), number -> lines[number])"
    return unpack(
        joined,
        text=F.expr(
            rf"if(blocks IS NULL, row.text, array_join({remaining_lines}, '\n'))"
        ),
        n_deleted_lines=F.expr("coalesce(array_size(array_distinct(gone)), 0)"),
        deleted_blocks=F.coalesce("blocks", F.array()),
    )


def _document_key() -> Column:
    """Build a join key from the document ID and text hash, so edits only apply to the same text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("content")
    )


def _split_into_sections(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Materialize one row per section with its ``doc`` key, ``lines`` and passage hashes."""
    sections_col = map_texts(
        "text", SECTIONS_SCHEMA, lambda text: list(_cut(text, config))
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    sections = docs_with_id.select(_document_key().alias("doc"), F.inline(sections_col))
    sections = sections.withColumn("section", F.xxhash64("doc", "number"))
    return materialize(sections.dropDuplicates(["section", "doc"]))


def _find_candidate_pairs(sections: DataFrame) -> DataFrame:
    """Pair each ``section`` with every ``partner`` where one of its passages first occurs."""
    hashes = sections.selectExpr("explode(passages) AS hash", "doc.id", "section")
    hash_stats = hashes.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("id").alias("first_id")
    )
    duplicate_hashes = materialize(hash_stats.where("n > 1").select("hash", "first_id"))
    matches = materialize(join_lookup(hashes, duplicate_hashes, "hash"))

    partners = (
        matches.where("id = first_id")
        .groupBy("hash")
        .agg(F.min("section").alias("partner"))
    )
    pairs = join_lookup(matches.where("id > first_id"), materialize(partners), "hash")
    return materialize(pairs.select("section", "partner").distinct())


def _align_sections(
    pairs: DataFrame, sections: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Align each section pair and return one row per common ``block``, with the later ``doc``."""

    @F.arrow_udf("array<struct<first_line: int, last_line: int>>")
    def align(earlier: pa.Array, later: pa.Array) -> pa.Array:
        section_pairs = zip(earlier.to_pylist(), later.to_pylist())
        span_type = pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
        return pa.array(
            [list(_find_duplicate_blocks(*pair, config)) for pair in section_pairs],
            pa.list_(span_type),
        )

    later = pairs.join(sections.select("section", "doc", "lines"), "section")
    partners = sections.selectExpr(
        "section AS partner", "doc.id AS source_id", "lines AS earlier"
    )
    joined = join_to_unique(
        later, partners, "partner", hot=find_hot_keys(pairs, "partner")
    )
    spans = joined.where("source_id < doc.id").select(
        "doc", "source_id", F.inline(align("earlier", "lines"))
    )
    return spans.select(
        "doc", F.struct("first_line", "last_line", "source_id").alias("block")
    )


def _cut(text: bytes, config: OverlapConfig) -> Iterator[tuple]:
    """Split a text into sections conforming to ``SECTIONS_SCHEMA``."""
    stripped = enumerate(map(bytes.strip, BytesIO(text)))
    lines = (
        (xxh3_128_digest(line), len(line.split()), i) for i, line in stripped if line
    )
    for section_index, window in enumerate(
        _sliding_windows(lines, config.section_lines, config.block_words - 1)
    ):
        digests, word_counts, line_numbers = zip(*window)
        passage_hashes = {
            _hash_digests(b"".join(digests[a:b]))
            for a, b in _find_passages(word_counts, config)
        }
        yield section_index, (b"".join(digests), word_counts, line_numbers), sorted(
            passage_hashes
        )


def _sliding_windows(items: Iterator, step: int, overlap: int) -> Iterator[list]:
    """Yield up to ``step + overlap`` items every ``step`` items, buffering only one window."""
    window = []
    while window := window + list(islice(items, step + overlap - len(window))):
        yield window
        window = window[step:]


def _hash_digests(digests: bytes) -> int:
    return xxh3_64_intdigest(digests) - (1 << 63)


def _find_passages(
    word_counts: Sequence[int], config: OverlapConfig
) -> list[tuple[int, int]]:
    """Return the shortest spans of at least ``block_words`` words starting or ending at each line.

    Any longer span is covered by the minimal spans it contains.
    """
    prefix_sums = list(accumulate(word_counts, initial=0))
    min_words = config.block_words
    spans = {
        (i, bisect_left(prefix_sums, total + min_words))
        for i, total in enumerate(prefix_sums)
    }
    spans |= {
        (bisect_right(prefix_sums, total - min_words) - 1, i)
        for i, total in enumerate(prefix_sums)
    }
    return sorted(
        (start, stop)
        for start, stop in spans
        if start >= 0 and stop <= len(word_counts)
    )


def _find_duplicate_blocks(
    earlier: dict, later: dict, config: OverlapConfig
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line number of each block to delete from the later section."""
    earlier_digests = _unpack_digests(earlier)
    later_digests = _unpack_digests(later)
    prefix_sums = list(accumulate(later["words"], initial=0))
    spans = [
        range(start, start + length)
        for _, start, length in find_common_blocks(earlier_digests, later_digests)
        if prefix_sums[start + length] - prefix_sums[start] >= config.block_words
    ]
    covered = {line for span in spans for line in span}
    seen_digests = set(earlier_digests)
    if any(
        digest in seen_digests
        for line, digest in enumerate(later_digests)
        if line not in covered
    ):
        # The diff preserves line order on both sides, so it misses moved and repeated passages.
        seen_passages = {
            earlier_digests[start:stop]
            for start, stop in _find_passages(earlier["words"], config)
        }
        for start, stop in _find_passages(later["words"], config):
            if later_digests[start:stop] in seen_passages and not covered.issuperset(
                span := range(start, stop)
            ):
                covered.update(span)
                spans.append(span)
    for span in spans:
        yield later["numbers"][span[0]], later["numbers"][span[-1]]


def _unpack_digests(section: dict) -> tuple[bytes, ...]:
    packed = section["digests"]
    return tuple(
        packed[i : i + DIGEST_BYTES] for i in range(0, len(packed), DIGEST_BYTES)
    )
