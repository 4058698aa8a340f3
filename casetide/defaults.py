"""Default date parameters for jobs. Jobs never derive them from the system clock."""

from datetime import date

FIRST_DAY = date(2021, 1, 1)
"""Start date of the register."""

LAST_DAY = date(2025, 1, 5)
"""Last date included in daily and weekly summaries."""

REPORT_END = date(2024, 12, 22)
"""End date of the report covering the full register."""

RUN_DATE = date(2025, 1, 1)
"""Date of the weekly run."""

CATCH_UP_DATES = (date(2024, 12, 2), date(2024, 12, 9), date(2024, 12, 23))
"""Dates of a series of weekly runs with one skipped week."""

HOLD_OUT_FROM = date(2024, 1, 1)
"""Train/test split date. Models train on earlier cases and are evaluated on the rest."""
