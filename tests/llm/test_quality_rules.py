"""Tests for text statistics, robust covariance estimation and quality filtering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from casetide.llm.outliers import Ellipsoid, fast_mcd, fit_ellipsoids
from casetide.llm.quality_rules import text_statistics, with_statistics, with_verdicts
from casetide.llm.queries import LABELS, evaluate_quality_rules
from casetide.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_column


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def evaluate_quality(spark, rows, **options):
    return with_verdicts(with_statistics(documents(spark, rows)), **options)


def test_text_statistics_match_brute_force():
    rng = random.Random(0)
    alphabet = ["a", "b", "é", "#", " ", " ", "\n", "\r", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(500)]
    for text in [*texts, *EDGE_CASE_TEXTS, prose(0, 50_000)]:
        assert text_statistics((text or "").encode())[:5] == reference_counts(text)
    assert text_statistics("Æ B1 ٣, «ß»\n\n€".encode())[5:] == (2, 2, 2, 4)


def test_repeated_word_count_is_exact_beyond_two_million_words():
    text = " ".join(map(str, [*range(2_200_000), 7, 8, 9, 10]))
    assert text_statistics(text.encode())[4] == 8


def test_fast_mcd_finds_minimum_determinant_subset():
    points = np.random.default_rng(1).standard_t(2, (13, 2))
    ridge = np.eye(2) * 1e-6
    fits = (
        Ellipsoid.around(np.array(subset), ridge) for subset in combinations(points, 8)
    )
    assert fast_mcd(points, ridge).log_det == pytest.approx(
        min(fit.log_det for fit in fits)
    )


def test_large_pool_fit_uses_all_points_and_tolerates_one_third_outliers(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -1], covariance, 20_000)
    rows = [
        ("large", point) for point in [*inliers, *rng.normal([-3, 6], 0.3, (10_000, 2))]
    ]
    rows += [(f"small {n % 9}", [n % 9, 0.0]) for n in range(30)]
    points = materialize(table(spark, rows, "pool string, vector array<double>"))
    models = {row.pool: row for row in fit_ellipsoids(points, [1e-3, 1e-3]).collect()}

    whitener = np.reshape(models["large"].whitener, (2, 2))
    assert models["large"].center == pytest.approx(inliers.mean(axis=0), abs=0.015)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, rel=0.12)
    assert models["small 8"].center == [8, 0]


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return " | ".join(prose(seed, 90).split())

    rows = [(n, prose(n, 60 + 9 * n), "en", "books") for n in range(60)]
    rows += [(100 + n, make_table_text(n), "en", "tables") for n in range(60)]
    rows += [(200 + n, prose(-n, 150), "en", f"blog {n}") for n in range(30)]
    outliers = [
        (make_table_text("a"), "books"),
        (prose("b", 90), "tables"),
        (prose("c", 90).upper(), "blog"),
    ]
    outliers += [(prose("d", 90).replace(" ", "$$$ "), "books")] * 200
    rows += [(900 + n, text, "en", source) for n, (text, source) in enumerate(outliers)]
    assert collect_sorted_column(
        evaluate_quality(spark, rows).where("NOT kept"), "doc_id"
    ) == list(range(900, 1_103))


def test_base_rules_reject_edge_cases_and_keep_long_or_isolated_documents(spark):
    half_repeated = " ".join(map(str, [*range(13), *range(39)]))
    valid_rows = [
        (None, prose(1, 200_000), None, None),
        *[(20, half_repeated, "xx", None)] * 2,
    ]
    invalid_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, prose(2, 49)),
        (11, f"{half_repeated} 0 1 2"),
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + invalid_rows), "kept", "n_words"
    )
    result = with_verdicts(with_statistics(docs)).collect()
    assert_columns_preserved(result)
    assert Counter(row.doc_id for row in result if row.kept) == {None: 1, 20: 2}
    assert all(
        row.base_failed == (row.distance is None) == (row.kept is False)
        for row in result
    )


def test_empty_input_produces_no_verdicts(spark):
    assert evaluate_quality(spark, []).isEmpty()


def test_query_verdicts_match_quality_labels(spark, sample):
    result = (
        evaluate_quality_rules(spark, sample)
        .join(LABELS.read(spark, sample), "doc_id")
        .collect()
    )
    assert all(row.kept == (row.quality == 1) for row in result if not row.base_failed)
