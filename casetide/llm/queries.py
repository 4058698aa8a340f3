"""Queries that run each operator on a full corpus table with production settings.

A corpus directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<table>.parquet``. A query requires only the tables it reads.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import (
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    warc,
)
from casetide.llm.embedding_dedup import find_embedding_duplicates
from casetide.llm.line_dedup import delete_common_blocks
from casetide.llm.simhash import with_duplicate_groups
from casetide.llm.tasks import repartition_for_parallelism, utf8
from casetide.llm.tokenization import with_token_ids
from casetide.sources.folders import SharedPath, materialize
from casetide.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})

BALANCED_MIX = dict.fromkeys(("source", "lang", "topic"), mixing.TemperatureShares(0.7))
"""Temperature sampling that reduces imbalance while still giving larger groups a larger share."""

MIXED_TOKEN_SHARE = 0.6
PIECE_MODEL = "piece_bpe_32k.model"


def default_model_file() -> str:
    """Return the path of the SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read all documents with enough partitions for CPU-intensive text processing."""
    return repartition_for_parallelism(DOCUMENTS.read(spark, corpus))


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and length."""
    docs = DOCUMENTS.read(spark, corpus).withColumns(
        {
            "size": F.length(utf8("text")).cast("long") + 1,
            "text_crc32": F.crc32(utf8("text")),
        }
    )
    # Sorting samples its input first, so materialize to avoid scanning the text twice.
    metadata_df = materialize(docs.drop("text"))
    sharded_df = sharding.hilbert_shards(
        metadata_df,
        ("lang", "source", "n_chars"),
        16,
        tie_break=("doc_id", "text_crc32"),
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "curve_index",
    )


def evaluate_quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stats_df = quality_rules.with_statistics(read_documents(spark, corpus)).drop("text")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = quality_rules.with_verdicts(stats_df)
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def archived_pages(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read back the record metadata.

    If ``output`` is omitted, the archives are temporary and last only as long as the application.
    """
    archive_dir = output or str(SharedPath.scratch(spark))
    warc.write_archive(PAGES.read(spark, corpus), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def detect_license_notices(spark: SparkSession, corpus: str) -> DataFrame:
    """Detect licence notices per document. Base notices are exact matches for common licences."""
    notices_df = licenses.with_notices(read_documents(spark, corpus))
    phrases = [notice.phrase for notice in licenses.BASE_NOTICES]
    base = F.filter(
        "notices", lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )
    return notices_df.withColumn("base", base).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.similarity), 0D) AS score",
        "notices",
    )


def find_embedding_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its duplicate group."""
    return find_embedding_duplicates(spark.read.parquet(f"{corpus}/embeddings.parquet"))


def sample_balanced_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampling rate and outcome, balanced by source, language and topic."""
    profile_df = mixing.with_tokens_and_topic(read_documents(spark, corpus)).drop(
        "text", "n_chars"
    )
    sampled_df = mixing.with_sample(profile_df, BALANCED_MIX, MIXED_TOKEN_SHARE)
    return sampled_df.withColumn("kept", F.col("copies") > 0)


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove text blocks that appear in earlier documents and report their positions."""
    return delete_common_blocks(DOCUMENTS.read(spark, corpus).select("doc_id", "text"))


def score_document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with a classifier trained with a third of the labels held out."""
    docs = DOCUMENTS.read(spark, corpus)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = quality_classifier.train_classifier(
        docs, LABELS.read(spark, corpus).where(~held_out)
    )
    return quality_classifier.with_score(
        repartition_for_parallelism(docs), network
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def find_simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and duplicate group, matching at Hamming distance <= 3."""
    docs = read_documents(spark, corpus).select("doc_id", "text")
    return with_duplicate_groups(docs, shingle_words=3, max_distance=3, keep_text=False)


def token_ids(
    spark: SparkSession, corpus: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    docs = read_documents(spark, corpus).select("doc_id", "text")
    return with_token_ids(docs, model_file or default_model_file()).drop("text")
