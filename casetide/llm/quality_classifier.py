"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.byte_network import ByteNetwork, TrainingConfig
from casetide.llm.tasks import map_text_slices, utf8
from casetide.sources.folders import materialize


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_docs: int = 6_000,
    max_bytes: int = 32 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train the network on a bounded sample of labelled documents, using only their full text.

    Documents are sampled in ``doc_id`` hash order, up to ``max_docs`` rows and ``max_bytes`` of
    text, which bounds the data collected to the driver regardless of corpus size. Texts are never
    truncated: any text larger than ``max_bytes`` is skipped. Training is deterministic for the same
    input rows.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Multiple
    labels for a document are averaged, and its rows are deduplicated by keeping the text that sorts
    last. Null text is treated as empty. With no labelled documents, the network predicts 0.5.
    """
    valid = labels.where(F.col(label_col).isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id").alias("draw")
    sampled = valid.groupBy("doc_id", sample_key).agg(F.avg(label_col).alias("label"))
    sampled = sampled.orderBy("draw", "doc_id").limit(max_docs)

    texts = docs.select("doc_id", utf8("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = materialize(texts.groupBy(sampled.columns).agg(F.max("text").alias("text")))
    training_rows = sorted(_limit_sample_bytes(texts, max_bytes).collect())
    targets = [doc.label for doc in training_rows]
    return ByteNetwork.trained([doc.text for doc in training_rows], targets, training)


def with_score(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed over the full text.

    Null text is scored as empty text, i.e. one chunk of padding. Rows are scored independently with
    no shuffle, so duplicates are preserved. An existing ``score`` column is overwritten and other
    columns pass through. Empty input returns no rows.
    """
    score = map_text_slices(
        text, "double", lambda texts: network.probabilities(texts.to_pylist())
    )
    return docs.withColumn("score", score)


def _limit_sample_bytes(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the rows with the lowest ``draw`` whose combined text size is within ``max_bytes``.

    The input must be materialized and have a bounded row count.
    """
    eligible = texts.where(F.length("text") <= max_bytes)
    total_bytes = 0
    for sample_key, size in sorted(eligible.select("draw", F.length("text")).collect()):
        total_bytes += size
        if total_bytes > max_bytes:
            return eligible.where(F.col("draw") < sample_key)
    return eligible
