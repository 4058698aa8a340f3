"""Queue processing and monitoring.

Workers record their outcomes in a copy of the queue in the output folder. Each run commits its
outcomes atomically, so no element is processed twice after an interruption.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.defaults import FIRST_DAY, LAST_DAY, RUN_DATE
from casetide.functions.dates import (
    as_date,
    date_literal,
    date_of,
    hours,
    midnight,
    parse_manual_timestamp,
)
from casetide.functions.payloads import with_payload_fields
from casetide.operators.frames import union_by_name
from casetide.operators.intake import (
    INTAKE_QUEUE,
    OUTCOME_TABLES,
    QUEUE_ORDER,
    REQUEST_QUEUE,
    validate_intake,
    validate_payload,
    validate_requests,
    get_pending_elements,
)
from casetide.operators.rules import RuleSet
from casetide.operators.screening import REPORT, build_listings
from casetide.operators.series import fill_gaps
from casetide.operators.timeline import numbered
from casetide.runs import run_with_retries
from casetide.session import run_in_parallel
from casetide.sources.folders import materialize, new_temp_path
from casetide.sources.register import Register
from casetide.sources.tables import QUEUE_ELEMENTS, Table
from casetide.sources.versions import StoredTable

ELEMENTS_PER_RUN = 100
STUCK_AFTER_HOURS = 24
RELEASE_LABEL = "release"

STORED_QUEUE = QUEUE_ELEMENTS.plus({"taken_by": "string"})
ANSWERED_REQUESTS = Table(
    "answered_requests",
    {"element_id": "bigint", "status": "string", "n_rows": "bigint"},
)


def sync_stored_queue(spark: SparkSession, source: str, output: str) -> StoredTable:
    """Upsert new and changed source elements into the stored queue, and return it.

    Only outcomes recorded by these jobs take precedence over the source. A released element is
    synced from the source again if its original worker turns out to have made progress.
    """
    queue = StoredTable(spark, output, STORED_QUEUE, ["element_id"])
    incoming = QUEUE_ELEMENTS.read(spark, source)
    if queue.versions():
        # Change detection shuffles only IDs and hashes. Materializing the changed IDs gives Spark
        # their actual size when it plans the join.
        non_status_columns = [
            name for name in QUEUE_ELEMENTS.columns if name != "status"
        ]
        original_status = F.expr(
            f"if(taken_by = '{RELEASE_LABEL}', 'IN_PROGRESS', status)"
        )
        stored_hashes = queue.read().select(
            "element_id",
            F.xxhash64(original_status, *non_status_columns).alias("copied"),
            (F.col("taken_by") != RELEASE_LABEL).alias("is_handled"),
        )
        changed = (
            incoming.select(
                "element_id", F.xxhash64("status", *non_status_columns).alias("state")
            )
            .join(stored_hashes, "element_id", "left")
            .where("NOT state <=> copied AND is_handled IS NOT TRUE")
        )
        incoming = incoming.join(
            materialize(changed.select("element_id")), "element_id", "left_semi"
        )
    queue.upsert(incoming.selectExpr("*", "string(NULL) AS taken_by"))
    return queue


def queue_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    queue_name: str = INTAKE_QUEUE,
    limit: int = ELEMENTS_PER_RUN,
    run_id: str | None = None,
) -> DataFrame:
    """Validate a queue's oldest pending elements, and mark each DONE or FAILED.

    Intake elements go to the same two tables as in :func:`queue_drain`, and report requests are
    processed as in :func:`queue_report_requests`. Other queues only validate the payload format.

    Returns the whole stored queue, with ``taken`` true for this run's elements. A run is attempted
    up to three times. Rerunning with the same ``run_id`` processes no additional elements.
    """
    output, run_id = output or new_temp_path(spark, "queue"), run_id or uuid.uuid4().hex

    def process_batch() -> DataFrame:
        queue = sync_stored_queue(spark, source, output)
        if not queue.holds(run_id):
            batch = (
                get_pending_elements(queue.read(), queue_name)
                .orderBy(*QUEUE_ORDER)
                .limit(limit)
            )
            if queue_name == INTAKE_QUEUE:
                processed = materialize(
                    validate_intake(batch).selectExpr("*", "bigint(NULL) run_no")
                )
                _upsert_outcomes(processed, output)
            elif queue_name == REQUEST_QUEUE:
                processed = _process_report_requests(materialize(batch), source, output)
            else:
                processed = validate_payload(batch)
            queue.upsert(processed.withColumn("taken_by", F.lit(run_id)), run_id)
        return queue.read()

    is_in_run = F.col("taken_by").eqNullSafe(run_id).alias("taken")
    return run_with_retries(process_batch).select(
        "element_id", "queue_name", "status", "message", is_in_run
    )


def queue_release_stuck(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date | str = RUN_DATE,
) -> DataFrame:
    """Requeue elements left IN_PROGRESS by a lost worker, which no run would otherwise pick up.

    An element is stuck if it was started, or failing that created, more than a day before the start
    of ``run_date``. It keeps its queue position. Returns the released elements still pending.
    """
    queue = sync_stored_queue(spark, source, output or new_temp_path(spark, "queue"))
    cutoff = midnight(as_date(run_date)) - hours(STUCK_AFTER_HOURS)
    in_progress = queue.read().where("status = 'IN_PROGRESS'")
    stuck = in_progress.where(F.coalesce("started_at", "created_at") < cutoff)
    queue.upsert(
        stuck.withColumns({"status": F.lit("NEW"), "taken_by": F.lit(RELEASE_LABEL)})
    )
    released = queue.read().where(F.col("taken_by") == RELEASE_LABEL)
    return released.select(
        "element_id", "queue_name", "status", "created_at", "started_at"
    )


def queue_drain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Process the entire intake backlog into an accepted table and a quarantine table.

    Returns the union of both tables. ``run_no`` is the run of :func:`queue_run` that would have
    processed the element, or null if one already did. The queue is updated last, so an interrupted
    drain is safe to rerun.
    """
    output = output or new_temp_path(spark, "queue")
    queue = sync_stored_queue(spark, source, output)
    validated = numbered(
        validate_intake(get_pending_elements(queue.read(), INTAKE_QUEUE)),
        QUEUE_ORDER,
        "place",
    )
    outcomes = validated.withColumn(
        "run_no", F.expr(f"place DIV {ELEMENTS_PER_RUN} + 1")
    )
    _upsert_outcomes(outcomes, output)
    queue.upsert(outcomes.withColumn("taken_by", F.lit("drain")))
    processed = union_by_name(
        table.read() for table in _outcome_tables(spark, output).values()
    )
    return processed.select(
        "element_id", "run_no", "status", "message", "case_id", "case_date"
    )


def queue_report_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute and store the report row count for each pending request's date range.

    A request without two valid dates is FAILED. The register is screened once, from the earliest to
    the latest requested date, regardless of overlap between requests. Returns all results so far.
    """
    output = output or new_temp_path(spark, "queue")
    queue = sync_stored_queue(spark, source, output)
    processed = _process_report_requests(
        get_pending_elements(queue.read(), REQUEST_QUEUE), source, output
    )
    queue.upsert(processed.withColumn("taken_by", F.lit("requests")))
    return _answered_requests_table(spark, output).read()


def _outcome_tables(spark: SparkSession, output: str) -> dict[str, StoredTable]:
    return {
        status: StoredTable(
            spark, output, table.plus({"run_no": "bigint"}), ["element_id"]
        )
        for status, table in OUTCOME_TABLES.items()
    }


def _upsert_outcomes(outcomes: DataFrame, output: str) -> None:
    spark = outcomes.sparkSession
    tables = _outcome_tables(spark, output)
    run_in_parallel(
        spark,
        lambda status: tables[status].upsert(outcomes.where(F.col("status") == status)),
        tables,
    )


def _answered_requests_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, output, ANSWERED_REQUESTS, ["element_id"])


def _process_report_requests(
    elements: DataFrame, source: str, output: str
) -> DataFrame:
    """Upsert the results of report requests, and return the elements with their outcomes."""
    spark = elements.sparkSession
    requests = validate_requests(elements)
    valid_ranges = requests.where("date_from <= date_to")
    min_date, max_date = valid_ranges.agg(F.min("date_from"), F.max("date_to")).first()
    register = Register.read(spark, source).between(
        min_date or date.max, max_date or date.min
    )
    listings = build_listings(register, RuleSet.read(spark, source))
    results = materialize(with_row_counts(requests, listings))
    _answered_requests_table(spark, output).upsert(results)
    return results


def with_row_counts(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``n_rows``, the distinct report row count from ``date_from`` through 00:00 of ``date_to``.

    The count is computed as the difference between two daily running totals.
    """
    report_rows = listings.groupBy(*REPORT.columns).agg(
        F.expr("min(case_ts) = case_date AS at_midnight")
    )
    days = union_by_name(
        [
            report_rows.selectExpr("case_date AS day", "at_midnight"),
            requests.selectExpr("explode(array(date_from, date_to)) AS day"),
        ]
    )
    running_totals = (
        days.groupBy("day")
        .agg(
            F.count("at_midnight").alias("n"),
            F.count_if("at_midnight").alias("n_midnight"),
        )
        .withColumn("n_before", F.sum("n").over(Window.orderBy("day")) - F.col("n"))
        .selectExpr("day", "struct(n_before, n_midnight) AS reached")
    )
    # Safe to broadcast: at most one row per day of the years 1 to 9999, regardless of input size.
    running_totals = F.broadcast(materialize(running_totals))
    row_count_expr = (
        "if(date_from > date_to, 0, last.n_before + last.n_midnight - first.n_before)"
    )
    return (
        requests.join(running_totals.toDF("date_from", "first"), "date_from", "left")
        .join(running_totals.toDF("date_to", "last"), "date_to", "left")
        .selectExpr(*requests.columns, f"{row_count_expr} AS n_rows")
    )


def queue_date_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse the intake queue's manually entered case dates, returning null for invalid values."""
    elements = QUEUE_ELEMENTS.read(spark, source).where(
        F.col("queue_name") == INTAKE_QUEUE
    )
    return (
        with_payload_fields(elements, "case_date")
        .selectExpr("element_id", "case_date AS date_text")
        .withColumn("parsed_ts", parse_manual_timestamp(F.col("date_text")))
        .withColumn("case_date", date_of("parsed_ts"))
    )


def queue_backlog_daily(
    spark: SparkSession,
    source: str,
    first_day: date | str = FIRST_DAY,
    last_day: date | str = LAST_DAY,
) -> DataFrame:
    """Count opened, done and failed elements, and the end-of-day backlog, per queue and day.

    An element whose ``ended_at`` is null or before ``created_at`` closes on the day it opened.
    """
    start_date = as_date(first_day)
    end_date = as_date(last_day)
    events = QUEUE_ELEMENTS.read(spark, source).selectExpr(
        "queue_name",
        "status",
        """stack(2, date(created_at), 1,
                    date(greatest(created_at, ended_at)), if(status IN ('DONE', 'FAILED'), -1, 0)
           ) AS (event_day, change)""",
    )
    # Clamp out-of-range events to the first or last day; they are left out of its event counts.
    clamped_day = F.least(
        F.greatest("event_day", date_literal(start_date)), date_literal(end_date)
    )
    counts = events.withColumn("day", clamped_day).groupBy("queue_name", "day")
    counts = counts.agg(
        F.expr("count_if(event_day = day AND change > 0) AS n_opened"),
        F.expr(
            "count_if(event_day = day AND change < 0 AND status = 'DONE') AS n_done"
        ),
        F.expr(
            "count_if(event_day = day AND change < 0 AND status = 'FAILED') AS n_failed"
        ),
        F.expr("sum(if(event_day <= day, change, 0)) AS growth"),
    )
    backlog = F.sum("growth").over(Window.partitionBy("queue_name").orderBy("day"))
    daily_counts = fill_gaps(
        counts, ["queue_name"], "day", start_date, end_date, step_days=1
    )
    return daily_counts.withColumn("backlog", backlog).drop("growth")
