"""Tests for the classifier against a naive convolution, numerical gradients and held-out labels."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetide.llm import byte_network
from casetide.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    as_matrix,
    chunks_of,
)
from casetide.llm.quality_classifier import train_classifier, with_score
from casetide.llm.queries import DOCUMENTS, LABELS, score_document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_column, collect_row_counts

SHORT_TRAINING = TrainingConfig(steps=60)


def spam(seed, n_words):
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def network(spark):
    docs = documents(
        spark, [(n, (spam, prose)[n % 2](n, 20 + 9 * n)) for n in range(60)] * 2
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (0, 0),
        (1, None),
        (2, 7),
        (99, 1),
        (None, 1),
    ]
    return train_classifier(
        docs, table(spark, labels, LABELS.schema), training=SHORT_TRAINING
    )


@pytest.mark.parametrize(
    "size", [CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES, 20_000]
)
def test_chunks_overlap_and_cover_the_whole_text(size):
    text = np.random.default_rng(size).bytes(size)
    starts = [text.index(chunk) for chunk in chunks_of(text)]
    assert starts[0] == 0 and starts[-1] + CHUNK_BYTES == size
    assert all(np.diff(starts) <= CHUNK_BYTES - byte_network.MIN_OVERLAP)


def test_logits_match_naive_convolution(network):
    (chunk,) = as_matrix(chunks_of(prose(0, 400).encode())[:1])
    windows = np.lib.stride_tricks.sliding_window_view(chunk, byte_network.FILTER_BYTES)
    responses = np.einsum("pob,obf->pf", np.eye(256)[windows], network.filters)
    pooled = np.sort(
        responses.reshape(byte_network.CELLS, byte_network.CELL_BYTES, -1).max(1), 0
    )
    features = (
        np.hstack([pooled[-1], pooled[-1] - pooled[-2], pooled.mean(0), 1])
        - network.usual
    )
    hidden = np.tanh(features @ network.hidden + network.hidden_bias)
    expected = hidden @ network.output + network.output_bias
    assert network.logits(chunk[None]) == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    labels = np.array([0.0, 1.0, 0.5])
    chunks = as_matrix([chunks_of(rng.bytes(size))[0] for size in (5_000, 300, 20)])
    model = ByteNetwork(*(weights.astype(float) for weights in network))

    def loss(perturbed):
        logits = perturbed.logits(chunks)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, weights, gradient in zip(
        model._fields, model, model.gradients(chunks, labels)[0]
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        plus, minus = (
            loss(model._replace(**{name: weights + sign * step})) for sign in (1, -1)
        )
        assert (plus - minus) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_all_chunks_of_long_text_contribute_to_score(network):
    clean, junk = prose("a", 30_000), spam("b", 3_000)
    scores = network.probabilities(
        [text.encode() for text in (clean, clean + junk, junk)]
    )
    assert scores[0] > scores[1] > 0.5 > scores[2]


@pytest.mark.parametrize("n_chunks", [1, 50, 5_001])
def test_training_batches_cover_all_chunks(n_chunks):
    batches = SHORT_TRAINING.batches(n_chunks)
    assert len(batches) >= SHORT_TRAINING.steps and set(batches.flat) == set(
        range(n_chunks)
    )


def test_training_keeps_learning_when_extended_to_full_epoch():
    texts = [(spam, prose)[n % 2](n, 40).encode() for n in range(1_000)]
    labels = np.arange(len(texts)) % 2
    config = TrainingConfig(steps=30, batch=8)
    network = ByteNetwork.trained(texts[:800], labels[:800], config)
    assert np.mean((network.probabilities(texts[800:]) >= 0.5) == labels[800:]) >= 0.95

    reference = ByteNetwork.trained(
        texts[:800], labels[:800], TrainingConfig(steps=100, batch=8)
    )
    assert all(map(np.array_equal, network, reference))


def test_training_learns_from_the_end_of_long_texts():
    prefix = prose("shared", 700)
    texts = [
        f"{prefix} {(spam, prose)[n % 2](n, 200)[:900]}".encode() for n in range(60)
    ]
    network = ByteNetwork.trained(
        texts[:40], [n % 2 for n in range(40)], TrainingConfig(steps=150)
    )
    scores = network.probabilities(texts[40:])
    assert scores[0::2].max() < 0.5 < scores[1::2].min()


@pytest.mark.parametrize(
    ("bounds", "n_docs"), [({}, 21), ({"max_docs": 7}, 7), ({"max_bytes": 54_999}, 10)]
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, bounds, n_docs
):
    texts = [*(prose(n, 2_000)[:5_000] for n in range(20)), prose("long", 20_000)]
    labels = table(spark, [(n, n % 2) for n in range(len(texts))], LABELS.schema)
    with patch.object(ByteNetwork, "trained") as mock_trained:
        train_classifier(documents(spark, [*enumerate(texts)] * 2), labels, **bounds)
    sample, targets, _ = mock_trained.call_args.args
    assert len(set(sample)) == len(sample) == n_docs
    assert targets == [texts.index(text.decode()) % 2 for text in sample]


def test_scoring_handles_edge_case_rows_and_conflicting_columns(spark, network):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, prose(1, 100_000), None, None)] * 2]
    result = with_score(
        with_conflicting_columns(documents(spark, rows), "score"), network
    ).collect()
    assert_columns_preserved(result)
    scores = {row.text: row.score for row in result}
    assert len(result) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])


def test_score_defaults_to_half_without_labels(spark):
    empty_df = documents(spark, [])
    untrained = train_classifier(empty_df, table(spark, [], LABELS.schema))
    assert with_score(empty_df, untrained).isEmpty()
    assert collect_sorted_column(
        with_score(documents(spark, [(1, "text")]), untrained), "score"
    ) == [0.5]


def test_query_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores = score_document_quality(spark, sample)
    labelled = scores.join(LABELS.read(spark, sample), "doc_id")
    accuracy = F.avg(F.expr("int(predicted = quality)"))
    per_label = dict(
        labelled.where("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert per_label[0] >= 0.9 and per_label[1] >= 0.95

    flipped = labelled.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    docs = DOCUMENTS.read(spark, sample).repartition(3)
    rescored = score_document_quality(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped)
    )
    assert collect_row_counts(rescored.drop("score")) == collect_row_counts(
        scores.drop("score")
    )
    assert collect_sorted_column(rescored, "score") == pytest.approx(
        collect_sorted_column(scores, "score"), abs=1e-5
    )
