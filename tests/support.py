"""Test helpers for building small source datasets and comparing results."""

import os
import re
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casetide.sources.folders import SharedPath
from casetide.sources.tables import ALL_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
TABLES = {table.name: table for table in ALL_TABLES}
NOON = datetime(2024, 6, 5, 12)


def sample_source(name: str) -> str:
    """Return the path of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def add_rows(source: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a single Parquet file. Missing columns are set to null."""
    table = TABLES[table_name]
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    folder = Path(table.path(str(source)))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_source(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a source dataset and return its path. Unspecified tables are created empty."""
    for name in TABLES:
        add_rows(folder, name, tables.get(name, ()))
    return str(folder)


def case(case_id: str, case_ts: datetime | None = NOON, **values) -> dict:
    """Build a ``cases`` row whose defaults pass the rules. Override them with ``values``."""
    row = {
        "case_no": case_id,
        "class_code": "02.41.10",
        "title": "Carport",
        "loaded_at": NOON,
    }
    return {"case_id": case_id, "case_ts": case_ts, **row, **values}


def info(case_id: str, address: str | None = "Vej 1", **values) -> dict:
    """Build a ``case_info`` row whose defaults pass the rules. Override them with ``values``."""
    return {
        "case_id": case_id,
        "case_type": "Hus",
        "address": address,
        "loaded_at": NOON,
        **values,
    }


def field(case_id: str, value: str | None, name: str = "Kategori", **values) -> dict:
    """Build a ``case_fields`` row."""
    row = {"field_name": name, "field_value": value, "loaded_at": NOON}
    return {"case_id": case_id, **row, **values}


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def collect_sorted_column(df: DataFrame, name: str) -> list:
    return sorted(row[name] for row in df.collect())


def connect_duckdb(source: str):
    """Return a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(source: str, sql: str) -> list[tuple]:
    return connect_duckdb(source).sql(sql).fetchall()


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference DuckDB query from its sibling ``_sql`` module, if any."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected_schema = [
        (name, dtype) for name, dtype, *_ in query(source, f"DESCRIBE {sql}")
    ]
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema
    actual = collect_row_counts(df)
    expected = Counter(query(source, sql))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_commits(folder_name: str, times: int = 1_000) -> Iterator[None]:
    """Make writes to a table fail after the data files are written but before the commit."""
    original_touch = SharedPath.touch
    failures = iter(range(times))

    def touch_or_fail(path: SharedPath) -> None:
        if f"/{folder_name}/" in str(path) and next(failures, None) is not None:
            raise OSError("made-up outage")
        original_touch(path)

    with patch.object(SharedPath, "touch", touch_or_fail):
        yield


def list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def part(workbook: Path, name: str) -> ElementTree.Element:
    """Return one XML part of a workbook after checking that all parts parse and are referenced."""
    with zipfile.ZipFile(workbook) as archive:
        assert archive.testzip() is None and archive.comment == b"\n"
        parts = {
            path: ElementTree.fromstring(archive.read(path))
            for path in archive.namelist()
        }
    linked = {
        item.get("Target") or item.get("PartName")
        for xml in parts.values()
        for item in xml
    }
    assert linked - {None} == {
        f"/{path}" for path in parts if re.fullmatch(r"xl/\w+.xml", path)
    }
    return parts[f"xl/{name}.xml"]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def find_connected_components(memberships: Iterable[tuple]) -> list[set]:
    """Return the connected components of ``(node, key)`` pairs using naive set merging."""
    component_by_node, first_node_by_key = {}, {}
    for node, key in memberships:
        component = component_by_node.setdefault(node, {node})
        target = component_by_node[first_node_by_key.setdefault(key, node)]
        if component is not target:
            target |= component
            component_by_node.update(dict.fromkeys(component, target))
    return list({id(nodes): nodes for nodes in component_by_node.values()}.values())
