"""Test that raked sampling rates meet all marginal targets and that samples follow those rates."""

import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetide.llm.mixing import (
    TemperatureShares,
    RakingConfig,
    FixedShares,
    explode_sample,
    with_sample,
    with_tokens_and_topic,
)
from casetide.llm.queries import sample_balanced_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts, settings

SCHEMA = "doc_id bigint, n_tokens bigint, source string, lang string"
TARGETS = {
    "source": FixedShares({"web": 5, "books": 3, None: 2}),
    "lang": FixedShares({"en": 0.6, "de": 0.4}),
    "topic": TemperatureShares(0),
}


@pytest.fixture
def corpus(spark):
    """Build a corpus whose sources differ in size, language mix and document length."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(source = 'web', 6, 3), 'en', 'de') AS lang",
        "int(sqrt(id % 9)) AS topic",
        "id % 11 + if(source = 'web', 10, 15) AS n_tokens",
    )


def sum_tokens_by(sampled_df, group_column, weight_expr="rate"):
    return dict(
        sampled_df.groupBy(group_column)
        .agg(F.expr(f"sum(n_tokens * {weight_expr})"))
        .collect()
    )


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(corpus):
    sampled_df = with_sample(corpus, TARGETS, 0.25)
    token_budget = 0.25 * corpus.agg(F.sum("n_tokens")).first()[0]
    target_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, shares in target_shares.items():
        expected_tokens = {
            value: share * token_budget for value, share in shares.items()
        }
        assert sum_tokens_by(sampled_df, column) == pytest.approx(
            expected_tokens, rel=3e-4
        )
        assert sum_tokens_by(sampled_df, column, "copies") == pytest.approx(
            expected_tokens, rel=0.06
        )
    assert sampled_df.agg(F.max("rate"), F.max("copies")).first() == (1, 1)
    assert collect_row_counts(
        with_sample(corpus.repartition(3), TARGETS, 0.25)
    ) == collect_row_counts(sampled_df)


def test_raking_preserves_odds_ratio_and_join_plan_gives_same_rates(spark):
    cells = [(0, 40, "a", "x"), (1, 20, "a", "y"), (2, 20, "b", "x"), (3, 20, "b", "y")]
    targets = dict.fromkeys(["source", "lang"], TemperatureShares(0))

    def compute_rates():
        sampled_df = with_sample(table(spark, cells, SCHEMA), targets, 0.5)
        return [row.rate for row in sorted(sampled_df.collect())]

    ax, ay, bx, by = compute_rates()
    assert ax * by == pytest.approx(ay * bx) and 40 * ax + 20 * ay == pytest.approx(
        25, rel=1e-4
    )
    with settings(spark, {"spark.casetide.hotKeyRows": 3}):
        assert compute_rates() == pytest.approx([ax, ay, bx, by])


@pytest.mark.parametrize(("copies", "rare", "common"), [(1, 1, 0.49), (3, 3, 0.47)])
def test_rare_value_is_capped_and_others_fill_remaining_budget(
    spark, copies, rare, common
):
    rows = [
        (0, 10, "rare", None),
        (1, 1_000, "common", None),
        (2, 990, "unwanted", None),
    ]
    targets = {"source": FixedShares({"rare": 1, "common": 1, "absent": 1})}
    sampled_df = with_sample(
        table(spark, rows, SCHEMA), targets, 0.25, RakingConfig(copies)
    )
    assert [row.rate for row in sorted(sampled_df.collect())] == pytest.approx(
        [rare, common, 0]
    )
    assert explode_sample(sampled_df).where("doc_id = 0").count() == rare


def test_conflicting_targets_give_intermediate_rates_and_log_warning(spark, caplog):
    df = table(spark, [(0, 100, "a", "x"), (1, 100, "b", "y")], SCHEMA)
    targets = {
        "source": FixedShares({"a": 3, "b": 1}),
        "lang": FixedShares({"x": 1, "y": 3}),
    }
    with caplog.at_level(logging.WARNING, "casetide"):
        assert all(0 < row.rate < 1 for row in with_sample(df, targets, 0.5).collect())
    assert "conflict" in caplog.text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Harbour harbour window",
        "a harbour",
        "window " * 300_000,
    ]
    rows = [*enumerate(texts), *[(None, "a harbour", None, None)] * 2]
    docs = with_conflicting_columns(documents(spark, rows), "topic", "rate")
    targets = dict.fromkeys(["source", "topic", "cell"], TemperatureShares(0.5))
    actual = with_sample(with_tokens_and_topic(docs), targets, 1).collect()
    assert_columns_preserved(actual)
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    assert all(
        row.n_tokens == len(split_words(row.text)) and row.copies == 1 for row in actual
    )
    topics = {row.text: row.topic for row in actual}
    assert (
        topics[None] is None
        and topics[texts[-3]] == topics[texts[-2]] != topics[texts[-1]]
    )


@pytest.mark.parametrize("rows", [[], [(0, None, "a", "x"), (1, -5, "b", "x")]])
def test_samples_nothing_when_input_has_no_tokens(spark, rows):
    sampled_df = with_sample(
        table(spark, rows, SCHEMA), {"source": TemperatureShares(0.5)}, 0.5
    )
    assert [row.copies for row in sampled_df.collect()] == [0] * len(rows)


def test_query_rebalances_languages(spark, sample):
    mixed_df = sample_balanced_mix(spark, sample)
    before = sum_tokens_by(mixed_df, "lang", "1")
    after = sum_tokens_by(mixed_df, "lang")
    scale = 0.6 * sum(before.values()) / sum(tokens**0.7 for tokens in before.values())
    expected_tokens = {lang: scale * tokens**0.7 for lang, tokens in before.items()}
    assert after == pytest.approx(expected_tokens, rel=1e-3)
