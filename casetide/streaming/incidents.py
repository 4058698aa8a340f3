"""Sessionize a job's errors into incidents, so that three failed attempts raise one alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.operators.frames import union_by_name
from casetide.sources.folders import new_temp_path
from casetide.sources.tables import RUN_LOGS, Table
from casetide.sources.versions import StoredTable
from casetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

INCIDENT_GAP_MINUTES = 30
ALERT_ERROR_THRESHOLD = 3

INCIDENTS = Table(
    "incidents",
    {
        "process_name": "string",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "n_errors": "bigint",
    },
)
"""An incident merged into another remains as a tombstone with ``n_errors = 0``."""


def stream_error_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of incidents: sessions of a process's errors with gaps of up to 30 minutes.

    A late-arriving log record can extend a stored incident or merge two of them.
    """
    output = output or new_temp_path(spark, "stream")
    incident_table = StoredTable(spark, output, INCIDENTS, ["process_name", "first_ts"])

    def upsert_incidents(errors: DataFrame, label: str) -> None:
        existing = incident_table.read(before=label).where("n_errors > 0")
        bursts = _aggregate_error_bursts(errors)
        merge_candidates = existing.join(bursts, "process_name", "left_semi")
        incident_table.upsert(merge_incidents(merge_candidates, bursts), label)

    errors = RUN_LOGS.read_stream(spark, source, pace.files_per_batch).where(
        "log_level = 'ERROR'"
    )
    run_stream(
        errors.select("process_name", "log_ts"),
        f"{output}/progress/incidents",
        pace,
        upsert_incidents,
    )
    incidents = incident_table.read().where("n_errors > 0")
    return incidents.withColumn("alert", F.col("n_errors") >= ALERT_ERROR_THRESHOLD)


def merge_incidents(existing: DataFrame, bursts: DataFrame) -> DataFrame:
    """Merge new error bursts into the existing incidents and return the changed incidents.

    Each input has at most one row per process and half hour, which bounds the window partitions.
    """
    window = Window.partitionBy("process_name").orderBy("first_ts", "is_new")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    within_gap = F.col("first_ts") <= prev_end + F.expr(
        f"INTERVAL {INCIDENT_GAP_MINUTES} MINUTES"
    )
    intervals = (
        union_by_name(
            [
                bursts.withColumn("is_new", F.lit(True)),
                existing.withColumn("is_new", F.lit(False)),
            ]
        )
        .withColumn("opens_at", F.when(within_gap, None).otherwise(F.col("first_ts")))
        .withColumn("start", F.max("opens_at").over(window))
    )
    merged = intervals.groupBy("process_name", "start").agg(
        F.max("last_ts"), F.sum("n_errors"), F.bool_or("is_new").alias("is_new")
    )
    tombstones = intervals.where("NOT is_new AND first_ts > start").withColumn(
        "n_errors", F.lit(0)
    )
    changed = merged.where("is_new").drop("is_new").toDF(*INCIDENTS.columns)
    return changed.unionByName(tombstones.select(*INCIDENTS.columns))


def _aggregate_error_bursts(errors: DataFrame) -> DataFrame:
    """Aggregate errors by process and 30-minute tumbling window, each part of a single incident."""
    bucket_expr = f"(hour(log_ts) * 60 + minute(log_ts)) DIV {INCIDENT_GAP_MINUTES}"
    by_bucket = errors.groupBy(
        "process_name", F.expr("date(log_ts)"), F.expr(bucket_expr)
    )
    return by_bucket.agg(
        F.min("log_ts").alias("first_ts"),
        F.max("log_ts").alias("last_ts"),
        F.count("*").alias("n_errors"),
    ).select(*INCIDENTS.columns)
