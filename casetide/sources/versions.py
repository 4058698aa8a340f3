"""Versioned Parquet tables that support upserts and appends."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from casetide.functions.dates import month_of
from casetide.sources.commits import DELTA, FULL, MERGED, Version, VersionedFolder
from casetide.sources.folders import SharedPath
from casetide.sources.tables import MONTH_COLUMN, Table

MAX_DELTAS = 32
MAX_DELTA_SHARE = 0.25


class StoredTable(VersionedFolder):
    """A merge-on-read Parquet table in ``<output>/<name>``.

    An upsert writes only its own rows, so its cost scales with the size of the change. On read,
    those rows supersede older rows with the same ``keys``. A table without keys is append-only.
    """

    def __init__(
        self, spark: SparkSession, output: str, table: Table, keys: Sequence[str] = ()
    ):
        super().__init__(spark, f"{output}/{table.name}")
        self.table = table
        self.keys = list(keys)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the first write labeled ``before``."""
        active_versions = _get_active_versions(self.versions(before))
        if not active_versions:
            return self.table.empty(self.spark)
        if len(active_versions) == 1 or not self.keys:
            return self._scan(active_versions)
        changed_keys = self._scan(active_versions[1:]).select(*self.keys)
        unchanged = self._scan(active_versions[:1]).join(
            changed_keys, self.keys, "left_anti"
        )
        return self._newest_rows(active_versions[1:]).unionByName(unchanged)

    def read_written(self, label: str) -> DataFrame:
        """Read only the rows that were appended with ``label``."""
        return self._scan(
            [version for version in self.versions() if version.label == label]
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, label, FULL)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or update rows by key. Keys must be non-null and unique within ``rows``."""
        self._compact()
        self._write(rows, label, DELTA)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows, unless a write with the same label has already been committed."""
        if not (label and self.holds(label)):
            self.upsert(rows, label)

    def _compact(self) -> None:
        """Compact excess deltas into one, or into the base if large, to keep reads cheap."""
        active_versions = _get_active_versions(self.versions())
        if len(active_versions) <= MAX_DELTAS:
            return
        base = active_versions[:1]
        deltas = active_versions[1:]
        if self._scan(deltas).count() < MAX_DELTA_SHARE * self._scan(base).count():
            self._write(self._newest_rows(deltas), "", MERGED)
        else:
            self.replace(self.read())

    def _write(self, rows: DataFrame, label: str, kind: str) -> None:
        self.table.check(rows)
        with self.new_version(label, kind) as path:
            self._writer(rows.selectExpr(*self.table.columns)).parquet(path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(self, versions: list[Version]) -> DataFrame:
        paths = (version.path for version in versions)
        return self.spark.read.schema(self.table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_rows(self, deltas: list[Version]) -> DataFrame:
        rows = self._scan(deltas)
        if len(deltas) == 1 or not self.keys:
            return rows
        version_folder = F.expr("split_part(_metadata.file_path, '/', -2)")
        latest_row = F.max_by(F.struct(*self.table.columns), version_folder)
        return rows.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")


class MonthlyTable(StoredTable):
    """An append-only table, with each write sorted and partitioned by month.

    The partition month is derived from the first column in ``order``.
    """

    def __init__(
        self, spark: SparkSession, output: str, table: Table, order: Sequence[str]
    ):
        super().__init__(spark, output, table)
        self.order = order

    def read_months(
        self, months: Collection[date], before: str | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but list and scan only the files in the given month partitions."""
        pattern = f"{MONTH_COLUMN}={{{','.join(map(str, months))}}}"
        versions = _get_active_versions(self.versions(before)) if months else []
        partitions = [
            version._replace(path=folder)
            for version in versions
            for folder in SharedPath(self.spark, f"{version.path}/{pattern}").matches()
        ]
        return self._scan(partitions) if partitions else self.table.empty(self.spark)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        df = rows.withColumn(MONTH_COLUMN, month_of(self.order[0])).hint(
            "rebalance", MONTH_COLUMN
        )
        return df.sortWithinPartitions(MONTH_COLUMN, *self.order).write.partitionBy(
            MONTH_COLUMN
        )


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the versions that have not been superseded: the base first, then its deltas."""
    active_versions = []
    for version in versions:
        retained = {FULL: [], MERGED: active_versions[:1], DELTA: active_versions}[
            version.kind
        ]
        active_versions = [*retained, version]
    return active_versions
