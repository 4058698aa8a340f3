"""Test license notice detection against brute force. The misspelled notices are synthetic."""

import random
import re

import pytest

from casetide.llm.licenses import (
    BASE_NOTICES,
    NOTICES,
    Notice,
    NoticeScanner,
    with_notices,
)
from casetide.llm.queries import detect_license_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {notice.label: notice.phrase.split() for notice in BASE_NOTICES}
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_notice_matches_iff_within_max_edit_distance(notice):
    rng = random.Random(notice.phrase)
    scanner = NoticeScanner(NOTICES)
    for _ in range(40):
        mutated = notice.phrase
        for _ in range(rng.randrange(notice.max_edits + 3)):
            position = rng.randrange(len(mutated))
            replacement = rng.choice(["", *"xé "])
            mutated = (
                mutated[:position]
                + replacement
                + mutated[position + rng.randint(0, 1) :]
            )
        words = f"see {mutated} a".split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        candidates = (
            ngram
            for ngram in ngrams
            if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
        )
        min_distance = min(
            (distance(ngram, notice.phrase) for ngram in candidates), default=99
        )
        _, matches = scanner.scan(" ".join(words).encode())
        edits = [edits for _, phrase, edits, *_ in matches if phrase == notice.phrase]
        assert edits == [min_distance] * (min_distance <= notice.max_edits)


def test_match_spans_index_into_original_text():
    text = (
        "Ærø 😀 — the GNU  Genral\nPublic-Licence, (CC BY-NC). Submit licenses; acc by"
    )
    n_words, matches = NoticeScanner(NOTICES).scan(text.encode())
    assert n_words == 15
    assert [
        (label, edits, word_index, text[start:end])
        for label, _, edits, _, word_index, start, end in matches
    ] == [
        ("gpl", 2, 4, "GNU  Genral\nPublic-Licence"),
        ("cc-by", 0, 8, "CC BY"),
        ("cc-by-nc", 0, 8, "CC BY-NC"),
    ]


@pytest.mark.parametrize(
    ("phrase", "edits"), [("MIT License", 1), ("cc-by", 0), ("cc", 2)]
)
def test_rejects_unsearchable_notice(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)


def test_query_finds_every_base_notice_match(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "CC",
        "by",
        "cc by",
        "Mit",
        "license",
        "licence",
        "apache",
        "GNU general public",
        "é",
    ]
    separators = [" ", " ", " ", "_", "\n", "-, ", "", " "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(14))
        )
        for _ in range(1_500)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 5_000, f"{prose(0, 100_000)} MIT License"]
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, enumerate(texts)))
    actual = sorted(detect_license_notices(spark, corpus_dir).collect())
    assert [row[1:6] for row in actual] == list(map(base_places, texts))
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (
            row.score == 1 if row.n_base else (0 < row.score <= 1) == bool(row.labels)
        )
    assert any(row.labels != row.base_labels for row in actual)


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "cc by", None, None)] * 2), "notices"
    )
    actual = with_notices(docs).collect()
    assert_columns_preserved(actual)
    assert [row.notices[0].label for row in actual] == ["cc-by"] * 2
    assert with_notices(documents(spark, [])).collect() == []
