"""Helpers for small test corpora. All texts, including edge cases and corrupt ones, are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.llm.queries import DOCUMENTS
from tests.support import find_connected_components

SYLLABLES = "an er in on re th st ou ble ing tion ea sh ly nd".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "a a a a",
    "ÆØÅ æøå İı ß 中文 😀 é no break \x00 \x1c \x85 #*$%&|<>",
    "line\n\nline\r\nline\n \n \nline",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row id key offset range count n group pool cell vector doc blocks tie axis0 a.b".split()


def prose(seed: object, n_words: int, line_words: int = 30) -> str:
    """Generate lines of sentences from random words. Texts with the same seed share a prefix."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        word = word.title() if not words or words[-1][-2] == "." else word
        words.append(
            word
            + rng.choice([".", ",", *[""] * 12])
            + " \n"[position % line_words == 0]
        )
    return "".join(words).rstrip()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full_rows = (
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    )
    return table(spark, full_rows, DOCUMENTS.schema)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names may collide with an operator's, each holding its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def write_corpus(corpus_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def min_node_by_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    memberships = [(node, node) for node in nodes] + [
        (endpoint, edge) for edge in edges for endpoint in edge
    ]
    return {
        node: min_node
        for component in find_connected_components(memberships)
        for min_node in [min(component)]
        for node in component
    }
