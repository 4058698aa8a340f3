"""Shared trigger, checkpoint and state store configuration for streaming queries.

No stream sets a watermark, because late rows must never be dropped. State therefore grows with the
number of keys, so it is stored on disk (RocksDB) rather than in memory.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casetide.session import is_local_mode
from casetide.sources.folders import temporary_steps

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    Without ``poll_seconds``, the stream processes the available files and terminates. With it, the
    stream polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its label to ``batch_handler``, checkpointing progress.

    After a restart, the last batch may be replayed with the same rows and label.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            batch_handler(batch, f"batch-{batch_id}")

    trigger = {"availableNow": True}
    if trigger_config.poll_seconds is not None:
        trigger = {"processingTime": f"{trigger_config.poll_seconds} seconds"}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _apply_state_store_settings(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so writing it to several tables computes it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them on start."""
    settings = dict(STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Every batch opens one state store per partition, so Spark's default of 200 is too many.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
