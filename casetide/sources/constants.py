"""Key-value job constants, including the watermark (the latest case date reported so far)."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.dates import as_date
from casetide.runs import WATERMARK_SET, BusinessRuleError
from casetide.sources.tables import JOB_CONSTANTS
from casetide.sources.versions import StoredTable

WATERMARK_KEY = "report_watermark"
DEFAULT_WATERMARK = date(1900, 1, 1)

log = logging.getLogger(__name__)


class MalformedWatermarkError(BusinessRuleError):
    """Raised when the stored watermark cannot be parsed as a date."""


def read_watermark(
    constants: DataFrame, parse: Callable[[str], date] = as_date
) -> date:
    """Return the watermark from ``constants``, or ``DEFAULT_WATERMARK`` if missing or null."""
    row = constants.where(F.col("constant_name") == WATERMARK_KEY).first()
    if row is None or row.constant_value is None:
        return DEFAULT_WATERMARK
    try:
        return parse(row.constant_value)
    except ValueError as error:
        raise MalformedWatermarkError(f"Malformed {WATERMARK_KEY}: {error}") from None


class ConstantsStore:
    """Job constants stored in an output folder. Falls back to ``initial`` until the first write.

    ``parse`` determines the accepted watermark formats. Updates are always written as ``yyyy-MM-dd``.
    """

    def __init__(
        self, initial: DataFrame, output: str, parse: Callable[[str], date] = as_date
    ):
        self._initial = initial
        self._parse = parse
        self._table = StoredTable(initial.sparkSession, output, JOB_CONSTANTS)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current constants, or the version preceding the one labeled ``before``."""
        return (
            self._table.read(before) if self._table.versions(before) else self._initial
        )

    def create(self) -> None:
        """Write the initial constants if the table does not exist yet."""
        if not self._table.versions():
            self._table.replace(self._initial)

    def watermark_of_run(self, run_date: date) -> date:
        """Return a run's starting watermark, using the original if the run already advanced it."""
        return read_watermark(self.read(before=run_date.isoformat()), self._parse)

    def advance_watermark(self, watermark: date, run_date: date | None = None) -> None:
        """Upsert the watermark if it is later than the stored one. Other constants are unchanged."""
        constants = self.read()
        if watermark > read_watermark(constants, self._parse):
            updated = constants.sparkSession.sql(
                "SELECT ?, ?", [WATERMARK_KEY, watermark.isoformat()]
            )
            unchanged = constants.where(F.col("constant_name") != WATERMARK_KEY)
            self._table.replace(
                unchanged.union(updated), run_date.isoformat() if run_date else ""
            )
            log.info("%s %s", WATERMARK_SET, watermark)
