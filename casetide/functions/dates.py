"""Reporting calendar and date parsing helpers.

Register timestamps are timezone-naive local times. Nothing here depends on the session's time zone
or locale.
"""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.text import matches_regex

WEEKS_PER_YEAR = 52

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Any ISO calendar or week date with an optional time. The standard library validates the time.
ISO_DATETIME = r"\d{4}(-\d\d-\d\d|\d{4}|-W\d\d(-\d)?|W\d\d\d?)([T ]\d.*)?"

# Weekly report file name that recipients expect: run date, previous week number, run year.
REPORT_NAME = "%s Byggesager fra uge %d %d.xlsx"


def as_date(value: date | str) -> date:
    """Convert a date or ``yyyy-MM-dd`` string to a date. Raise ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(ISO_DATE, value):
        with suppress(ValueError):
            return date.fromisoformat(value)
    raise ValueError(f"{value!r} is not a date of the form yyyy-MM-dd")


def written_date(text: str) -> date:
    """Parse an ISO calendar or week date, discarding any time and UTC offset."""
    if re.fullmatch(ISO_DATETIME, text, re.ASCII):
        with suppress(ValueError):
            return datetime.fromisoformat(text).date()
    raise ValueError(f"{text!r} is not an ISO date")


def date_literal(day: date | None) -> Column:
    """Return a date literal column, or a null date for ``None``."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)")


def midnight(day: date | Column) -> Column:
    """Return the start of a day (00:00) as a ``timestamp_ntz``."""
    return (day if isinstance(day, Column) else date_literal(day)).cast("timestamp_ntz")


def in_range(date_from: date | str, date_to: date | str) -> Column:
    """Check whether ``case_ts`` is between 00:00 on the two dates, inclusive.

    A case timestamped after 00:00 on ``date_to`` falls in the next range.
    """
    return F.col("case_ts").between(
        midnight(as_date(date_from)), midnight(as_date(date_to))
    )


def date_of(timestamp: str | Column) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_of(timestamp: str | Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(timestamp), "month")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def last_sunday(run_date: Column) -> Column:
    """Return the end of a run's range: the last Sunday strictly before the run date."""
    return F.date_sub(week_start(run_date), 1)


def get_previous_sunday(run_date: date) -> date:
    """Return the equivalent of :func:`last_sunday` for a Python date."""
    return run_date - timedelta(days=run_date.isoweekday())


def get_monday_bounds(first_day: date, last_day: date) -> tuple[date, date]:
    """Return the first and last Mondays in a date range."""
    return (
        first_day + timedelta(days=-first_day.weekday() % 7),
        last_day - timedelta(days=last_day.weekday()),
    )


def cutoff_sunday(timestamp: Column) -> Column:
    """Return the earliest cutoff that includes a timestamp: the Sunday 00:00 at or after it."""
    return F.next_day(date_of(timestamp - F.expr("INTERVAL 1 MICROSECOND")), "Sun")


def hours(n_hours: int) -> Column:
    """Return an interval of whole hours."""
    return F.expr(f"INTERVAL {n_hours:d} HOURS")


def scheduled_run_timestamp(sunday: Column) -> Column:
    """Return a week's scheduled run time: 06:00 on the Monday after ``sunday``."""
    return midnight(sunday) + hours(30)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def run_labels(run_date: Column) -> dict[str, Column]:
    """Return a run's week numbers and report name, keyed by column name.

    The name combines the previous week with the run's calendar year, which is misleading around
    New Year. ``iso_year_prev`` holds that week's actual ISO year.
    """
    prev_week = F.date_sub(run_date, 7)
    name_parts = (
        F.date_format(run_date, "yyyyMMdd"),
        F.weekofyear(prev_week),
        F.year(run_date),
    )
    return {
        "iso_week_current": F.weekofyear(run_date),
        "iso_week_prev": F.weekofyear(prev_week),
        "iso_year_prev": iso_year(prev_week),
        "report_name": F.format_string(REPORT_NAME, *name_parts),
    }


def report_name(run_date: date) -> str:
    """Return the same ``report_name`` as :func:`run_labels` for a Python date."""
    prev_week = (run_date - timedelta(days=7)).isocalendar().week
    return REPORT_NAME % (f"{run_date:%Y%m%d}", prev_week, run_date.year)


def parse_iso_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(matches_regex(text, ISO_DATE), text.try_cast("date"))


def parse_manual_timestamp(text: Column) -> Column:
    """Parse a manually entered date as a timestamp, returning null if unsupported or invalid.

    Leading and trailing spaces are ignored. Supported formats are ``yyyy-MM-dd`` with an optional
    ``HH:mm:ss`` after a space or ``T``, ``yyyyMMdd``, ``dd-MM-yyyy`` and ``dd/MM/yyyy``.
    """
    iso = F.trim(text)
    iso = F.regexp_replace(iso, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    iso = F.regexp_replace(
        iso, r"\A([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})\z", "$4-$3-$1"
    )
    return F.when(
        matches_regex(iso, f"{ISO_DATE}([ T]{CLOCK_TIME})?"),
        iso.try_cast("timestamp_ntz"),
    )
