"""Pipeline that turns raw documents into a cleaned, balanced and tokenized training set.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is
materialized as Parquet in the shared directory, so losing an executor only requires recomputing
part of one stage. All stages except the last return the ``documents`` columns and drop any others.
Empty input produces empty output. See each stage's operator for null and duplicate row handling.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm import line_dedup, mixing, quality_rules, simhash, tokenization
from casetide.llm.queries import (
    BALANCED_MIX,
    DOCUMENTS,
    MIXED_TOKEN_SHARE,
    default_model_file,
)
from casetide.llm.tasks import repartition_for_parallelism
from casetide.session import create_session
from casetide.sources.folders import materialize, temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive, or outliers for their language and source.

    Null text counts as too short.
    """
    evaluated_df = quality_rules.with_verdicts(
        quality_rules.with_statistics(_select_document_columns(docs))
    )
    return _select_document_columns(evaluated_df.where("kept"))


def delete_repeated_blocks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in earlier documents, and drop documents that become blank.

    ``n_chars`` is recomputed for modified text. Documents with no deleted lines pass through
    unchanged, including those with null text.
    """
    deduplicated_df = line_dedup.delete_common_blocks(_select_document_columns(docs))
    is_unchanged = F.col("n_deleted_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduplicated_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return _select_document_columns(filtered_df.withColumn("n_chars", n_chars))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are linked when their SimHash fingerprints have a Hamming distance of at most 3.
    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement, balancing by source, language and topic."""
    profiled_df = mixing.with_tokens_and_topic(_select_document_columns(docs))
    return _select_document_columns(
        mixing.explode_sample(
            mixing.with_sample(profiled_df, BALANCED_MIX, MIXED_TOKEN_SHARE)
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with verified SentencePiece token IDs. Null text produces no tokens."""
    return tokenization.with_token_ids(
        _select_document_columns(docs), default_model_file()
    ).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_blocks),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory."""
    docs = repartition_for_parallelism(DOCUMENTS.read(spark, sf_dir))
    for _, stage in STAGES:
        with temporary_steps():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENTS.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(create_session(), options.corpus).write.parquet(options.output)
