"""Test patience diff and line block deduplication against handwritten cases and brute force."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from casetide.llm.line_dedup import OverlapConfig, delete_common_blocks
from casetide.llm.patience import find_common_blocks
from casetide.llm.queries import DOCUMENTS, deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def text_of(names):
    """Build one line per character: 30 words if uppercase, 8 if lowercase, blank for a space."""
    return "\n".join(
        prose(name, 30 * name.isupper() + 8 * name.islower()) for name in names
    )


def assert_dedup_complete_and_sound(texts, rows):
    """Assert that passages from earlier texts are deleted and each deletion is in its source."""

    def get_nonblank_lines(text):
        return [
            (i, line.strip())
            for i, line in enumerate(text.split("\n"))
            if split_words(line)
        ]

    first_doc_by_passage = {}
    for row in sorted(rows):
        lines, raw_lines = get_nonblank_lines(texts[row.doc_id]), texts[
            row.doc_id
        ].split("\n")
        deleted_indices = {
            i for first, last, _ in row.deleted_blocks for i in range(first, last + 1)
        }
        assert row.text == "\n".join(
            line for i, line in enumerate(raw_lines) if i not in deleted_indices
        )
        assert row.n_deleted_lines == len(deleted_indices)
        for first, last, source_id in row.deleted_blocks:
            block = "".join(f"\n{line}\n" for i, line in lines if first <= i <= last)
            source = "".join(
                f"\n{line}\n" for _, line in get_nonblank_lines(texts[source_id])
            )
            assert source_id < row.doc_id and block in source
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 12, len(lines)) + 1):
                indices, passage = zip(*lines[start:stop])
                if first_doc_by_passage.setdefault(passage, row.doc_id) < row.doc_id:
                    assert (
                        deleted_indices >= set(indices)
                        or len(split_words(" ".join(passage))) < 10
                    )


def test_alignment_anchors_on_unique_rather_than_frequent_lines():
    assert find_common_blocks("A}}}B", "x}}}Ay") == [(0, 4, 1)]
    assert find_common_blocks("ABCDE", "xDEABCy") == [(0, 3, 3)]
    assert find_common_blocks("xA--B--y", "zA--CB--w") == [(1, 1, 3), (4, 5, 3)]
    assert find_common_blocks("xaay", "zaaw") == [(1, 1, 2)]
    assert find_common_blocks("", "a") == find_common_blocks("a", "b") == []


def test_common_blocks_match_and_are_ordered_in_both_inputs():
    rng = random.Random(5)
    for _ in range(2_000):
        old, new = (rng.choices("abcdefgh", k=rng.randrange(14)) for _ in range(2))
        blocks = find_common_blocks(old, new)
        assert bool(blocks) == bool(set(old) & set(new))
        assert all(old[a : a + n] == new[b : b + n] for a, b, n in blocks)
        assert all(
            a + n <= c and b + n <= d for (a, b, n), (c, d, _) in pairwise(blocks)
        )


def test_removes_copied_moved_and_repeated_blocks_from_later_document(spark):
    cases = [
        ("AbcDeF", "AbcDeF"),
        ("AbcDeF", ""),
        ("GA bcH", "GH"),
        ("FIAJF", "IJ"),
        ("KbcL", "KL"),
        ("MeN", "MeN"),
        ("OO", "OO"),
    ]
    docs = documents(spark, enumerate(text_of(before) for before, _ in cases))
    actual = sorted(delete_common_blocks(docs).collect())
    assert [row.text for row in actual] == [text_of(after) for _, after in cases]
    assert actual[2].deleted_blocks == [(1, 4, 0)]


@pytest.mark.parametrize(("footer", "left"), [("a", "a"), ("ab", "")])
def test_keeps_frequent_lines_only_below_min_block_size(
    spark, either_size, footer, left
):
    def make_text(seed, shared_lines):
        return f"{prose(seed, 30)}\n{text_of(shared_lines)}".strip()

    docs = documents(
        spark, [(n, make_text(n, footer if n % 2 else "cdef")) for n in range(80)]
    )
    actual = [row.text for row in sorted(delete_common_blocks(docs).collect())]
    assert actual[:2] == [make_text(0, "cdef"), make_text(1, footer)]
    assert actual[2:] == [make_text(n, left * (n % 2)) for n in range(2, 80)]


@pytest.mark.parametrize("copies", [16, 17, 1_000])
def test_removes_short_block_regardless_of_document_frequency(spark, copies):
    blocks = [
        prose("ten", 10),
        text_of("ab"),
        prose("24", 24),
        prose("list", 10, line_words=1),
    ]
    suffixes = [f"own {n}\n{prose('nine', 9)}" for n in range(copies * len(blocks))]
    texts = [
        f"{blocks[n % len(blocks)]}\n{suffix}" for n, suffix in enumerate(suffixes)
    ]
    actual = sorted(delete_common_blocks(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in actual] == texts[: len(blocks)] + suffixes[
        len(blocks) :
    ]


def test_removes_block_whose_lines_first_occur_in_different_documents(spark):
    docs = documents(spark, enumerate(map(text_of, ["Ax", "By", "CxyE", "DxyF"])))
    actual = sorted(delete_common_blocks(docs).collect())
    assert [row.text for row in actual] == list(
        map(text_of, ["Ax", "By", "CxyE", "DF"])
    )
    assert actual[3].deleted_blocks == [(1, 2, 2)]


def test_detects_duplicates_among_frequent_lines_and_across_section_boundaries(spark):
    rng = random.Random(6)
    line_pool = [prose(n, size) for n, size in enumerate([0, 1, 3, 7, 7, 12, 12, 24])]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(90))) for _ in range(25)]
    result_df = delete_common_blocks(
        documents(spark, enumerate(texts)), OverlapConfig(section_lines=10)
    )
    assert_dedup_complete_and_sound(texts, result_df.collect())


def test_handles_edge_case_rows_long_duplicate_and_conflicting_columns(spark):
    long_text = prose("long", 200_000, line_words=5)
    passage = text_of("A")
    unchanged = [
        *enumerate([*EDGE_CASE_TEXTS, None, "", "one"]),
        (30, long_text),
        (None, passage),
    ]
    unchanged += [(40, passage)] * 2
    rows = [
        *unchanged,
        (31, f"{long_text}\nnew"),
        *[(41, f" {passage}\r\nown")] * 2,
        (41, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "deleted_blocks")
    actual = delete_common_blocks(docs).collect()
    assert_columns_preserved(actual)
    edited = [(31, "new"), (41, "own"), (41, "own"), (41, "other")]
    assert Counter(row[:2] for row in actual) == Counter(unchanged + edited)


def test_empty_input_returns_no_rows(spark):
    assert delete_common_blocks(documents(spark, [])).isEmpty()


def test_query_removes_all_duplicate_passages_from_sample(spark, sample):
    texts = dict(DOCUMENTS.read(spark, sample).select("doc_id", "text").collect())
    rows = deduplicated_lines(spark, sample).collect()
    assert len(rows) == len(texts)
    assert_dedup_complete_and_sound(texts, rows)
