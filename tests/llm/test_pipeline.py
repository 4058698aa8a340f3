"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from casetide.llm.queries import DOCUMENTS, default_model_file
from casetide.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_column

PASSAGE = prose("passage", 60)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 120) for doc_id in range(60)} | {
        60: prose(60, 2_000)
    }
    clean[61] = f"{prose(61, 90)}\n{PASSAGE}"
    dirty = {
        100: prose(100, 120).replace(" ", "### "),
        101: "too short",
        102: clean[0],
        103: f"{PASSAGE}\n{prose(103, 90)}",
        104: " ".join(clean[60].split()) + " more",
    }
    rows = [
        (n, text, "en", "web" if n % 5 else "books")
        for n, text in (clean | dirty).items()
    ]
    docs, outputs = documents(spark, rows), {}
    corpus = write_corpus(tmp_path, documents=docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert dict(docs.dtypes) == DOCUMENTS.columns
        assert docs.where("n_chars != length(text)").isEmpty()
        outputs[name] = dict(docs.select("doc_id", "text").collect())

    assert outputs["quality_rules"] == clean | {n: dirty[n] for n in (102, 103, 104)}
    assert outputs["line_dedup"] == clean | {103: prose(103, 90), 104: dirty[104]}
    assert outputs["simhash_dedup"] == clean | {103: prose(103, 90)}
    assert (
        {}.items() < outputs["source_mixing"].items() < outputs["simhash_dedup"].items()
    )

    model = SentencePieceProcessor(model_file=default_model_file())
    encoded = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id: model.decode(row.token_ids) for row in encoded} == outputs[
        "source_mixing"
    ]


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        (corpus_pipeline.apply_quality_rules, 3),
        (corpus_pipeline.delete_repeated_blocks, 11),
        (corpus_pipeline.drop_near_duplicates, 8),
        (corpus_pipeline.encode_tokens, 11),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, stage, n_kept):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 50_000), None, None),
        *[(20, PASSAGE)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "topic")
    result_df = stage(spark, docs, "")
    assert len(result_df.collect()) == n_kept and "row" not in result_df.columns


def test_mixing_samples_without_replacement_and_skips_rows_without_tokens(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None, None, None),
        (21, prose(1, 50_000), "de", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copies", "topic")
    sampled_ids = collect_sorted_column(
        corpus_pipeline.mix_sources(spark, docs, ""), "doc_id"
    )
    assert (
        sampled_ids
        and len(sampled_ids) == len(set(sampled_ids))
        and 20 not in sampled_ids
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    corpus = write_corpus(tmp_path, documents=documents(spark, []))
    assert corpus_pipeline.run(spark, corpus).isEmpty()
