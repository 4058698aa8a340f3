"""Read and write DataFrames as Excel workbooks, each with one sheet containing one table.

Spark renders the cells and each task zips its own rows, so a result of any size is written in
parallel across as many workbooks as needed. The format is Office Open XML (ECMA-376).
"""

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, islice
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from casetide.sources.folders import SharedPath

SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
PACKAGE_NS = f"{SCHEMA_BASE_URI}/package/2006"
RELATIONSHIPS_NS = f"{SCHEMA_BASE_URI}/officeDocument/2006/relationships"
NAMESPACES = (
    f'xmlns="{SCHEMA_BASE_URI}/spreadsheetml/2006/main" xmlns:r="{RELATIONSHIPS_NS}"'
)
CONTENT_TYPES = {
    "workbook": "sheet.main",
    "sheet": "worksheet",
    "styles": "styles",
    "table": "table",
}
STYLES = f"""<styleSheet {NAMESPACES}>
<numFmts><numFmt numFmtId="164" formatCode="dd-mm-yyyy"/></numFmts>
<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills><fill><patternFill patternType="none"/></fill></fills>
<borders><border/></borders>
<cellStyleXfs><xf/></cellStyleXfs>
<cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>
</styleSheet>"""
TEXT_CELL = '<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
DATE_CELL = '<c s="1"><v>', "</v></c>"
NUMBER_CELL = "<c><v>", "</v></c>"
BOOLEAN_CELL = '<c t="b"><v>', "</v></c>"
TEMPORAL_TYPES = DateType, TimestampType, TimestampNTZType
EXCEL_EPOCH = "1899-12-30"
MILLIS_PER_DAY = 86_400_000
MAX_CELL_CHARS = 32_767
MAX_EXACT_NUMBER = 1e15
MAX_COLUMN_WIDTH = 255
MAX_SHEET_ROWS = 1_048_576

ROWS_PER_WORKBOOK = 100_000
"""Default row limit, low enough for a workbook to open quickly and fit in a task's memory."""


def write_workbooks(
    df: DataFrame,
    path: str,
    name: str,
    sheet_name: str,
    widths: Sequence[int],
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> list[str]:
    """Write ``df`` to the new folder ``path``, preserving row order, and return the file names.

    A single workbook is named ``<name>.xlsx``; multiple are named ``<name> (1).xlsx`` and so on.
    Column names become the headers. Text is truncated to Excel's cell limit of 32,767 characters.
    """
    if not 0 < rows_per_file < MAX_SHEET_ROWS:
        raise ValueError(f"A sheet cannot hold {rows_per_file} rows under its header")
    values = df.toDF(*(f"value{i}" for i in range(len(df.columns))))
    cells = (_encode_cell(F.col(field.name), field.dataType) for field in values.schema)
    xml_rows = values.select(
        F.concat(F.lit("<row>"), *cells, F.lit("</row>")).alias("line")
    )
    workbooks = xml_rows.mapInArrow(
        _make_workbook_writer(df.columns, sheet_name, widths, rows_per_file),
        "book binary",
    )
    # Spark has no binary file writer, but its text writer passes bytes through. Using it preserves
    # Spark's guarantee that a retried task commits its files only once.
    workbooks.selectExpr("string(book)").write.option("maxRecordsPerFile", 1).text(path)

    files = sorted(SharedPath(df.sparkSession, f"{path}/part-*").matches())
    file_names = []
    for number, file in enumerate(files, start=1):
        suffix = f" ({number:0{len(str(len(files)))}d})" if len(files) > 1 else ""
        file_names.append(f"{name}{suffix}.xlsx")
        SharedPath(df.sparkSession, file).rename(file_names[-1])
    return file_names


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of workbooks written by :func:`write_workbooks`. Row order is not preserved.

    A sheet does not distinguish empty strings from nulls, so both are read as null. Arrays, maps
    and structs are read as their string representations.
    """
    workbooks = spark.read.format("binaryFile").load(path).select("content")
    df = workbooks.mapInArrow(_make_workbook_reader(), "cells array<string>")
    values = (
        _decode_cell(df.cells[i], field.dataType) for i, field in enumerate(schema)
    )
    return df.select(*values).toDF(*schema.names)


def _encode_cell(value: Column, dtype: DataType) -> Column:
    """Encode a value as cell XML, falling back to text if no Excel type represents it exactly."""

    def wrap_in_tags(content: Column, tags: tuple[str, str]) -> Column:
        return F.concat(F.lit(tags[0]), content, F.lit(tags[1]))

    text = _truncate_cell_text(value.cast("string"))
    for character in "&<>":
        text = F.replace(text, F.lit(character), F.lit(escape(character)))
    cell = wrap_in_tags(text, TEXT_CELL)
    if isinstance(dtype, TEMPORAL_TYPES):
        serial_date = F.date_diff(value, F.expr(f"DATE '{EXCEL_EPOCH}'"))
        if not isinstance(dtype, DateType):
            epoch = F.expr(f"TIMESTAMP_NTZ '{EXCEL_EPOCH}'")
            serial_date = F.timestamp_diff(
                "MILLISECOND", epoch, value.cast("timestamp_ntz")
            )
            serial_date /= MILLIS_PER_DAY
        # Excel serial dates are correct only from March 1900, so write earlier dates as text.
        text_cell = wrap_in_tags(F.date_format(value, "dd-MM-yyyy"), TEXT_CELL)
        cell = F.when(
            serial_date >= 61, wrap_in_tags(serial_date, DATE_CELL)
        ).otherwise(text_cell)
    elif isinstance(dtype, NumericType):
        is_exact = F.abs(value.cast("double")) < MAX_EXACT_NUMBER
        cell = F.when(is_exact, wrap_in_tags(text, NUMBER_CELL)).otherwise(cell)
    elif isinstance(dtype, BooleanType):
        cell = wrap_in_tags(value.cast("int"), BOOLEAN_CELL)
    return F.coalesce(cell, F.lit("<c/>"))


def _truncate_cell_text(text: Column) -> Column:
    """Truncate text to the cell limit. Excel counts a character above U+FFFF as two."""
    n_non_bmp = F.regexp_count(text, F.lit(r"[^\x{0}-\x{FFFF}]"))
    max_len = F.greatest(MAX_CELL_CHARS - n_non_bmp, F.lit(MAX_CELL_CHARS // 2))
    return F.when(
        F.octet_length(text) > MAX_CELL_CHARS, F.left(text, max_len)
    ).otherwise(text)


def _decode_cell(cell: Column, dtype: DataType) -> Column:
    if isinstance(dtype, TEMPORAL_TYPES):
        millis = F.round(cell.try_cast("double") * MILLIS_PER_DAY).cast("bigint")
        ts = (
            F.expr(f"TIMESTAMP_NTZ '{EXCEL_EPOCH}'")
            + F.expr("INTERVAL 1 MILLISECOND") * millis
        )
        return F.coalesce(ts.cast(dtype), F.try_to_date(cell, "dd-MM-yyyy").cast(dtype))
    return cell.try_cast(dtype) if isinstance(dtype, AtomicType) else cell


def _make_workbook_reader() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a self-contained ``mapInArrow`` reader, so executors need not import this module."""
    escape_regex = re.compile("_x([0-9A-F]{4})_")

    def parse_cell(cell: ElementTree.Element) -> str | None:
        return (
            escape_regex.sub(lambda m: chr(int(m[1], 16)), "".join(cell.itertext()))
            or None
        )

    def parse_rows(content: bytes) -> Iterator[list[str | None]]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            "xl/sheet.xml"
        ) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    yield list(map(parse_cell, element))
                    element.clear()

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for workbook in chain.from_iterable(batch.column(0) for batch in batches):
            for rows in batched(islice(parse_rows(workbook.as_py()), 1, None), 10_000):
                yield pa.record_batch({"cells": pa.array(rows, pa.list_(pa.string()))})

    return deserialize_partition


def _make_workbook_writer(
    headers: Sequence[str], sheet_name: str, widths: Sequence[int], rows_per_file: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a self-contained ``mapInArrow`` writer, so executors need not import this module."""
    static_parts = _build_static_parts(sheet_name)
    cols_xml = "".join(
        f'<col min="{i}" max="{i}" width="{min(width, MAX_COLUMN_WIDTH)}" customWidth="1"/>'
        for i, width in enumerate(widths, start=1)
    )
    header_row = "".join(escape(header).join(TEXT_CELL) for header in headers)
    prefix = f"<worksheet {NAMESPACES}><cols>{cols_xml}</cols><sheetData><row>{header_row}</row>"
    suffix = (
        '</sheetData><tableParts><tablePart r:id="table"/></tableParts></worksheet>'
    )
    table_cols_xml = "".join(
        f'<tableColumn id="{i}" name={quoteattr(header)}/>'
        for i, header in enumerate(headers, 1)
    )
    last_column = _column_letters(len(headers))
    # Escape as _xHHHH_ any character XML cannot preserve, and the underscore of a literal _xHHHH.
    unsafe_char_regex = re.compile(
        r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
    )

    def escape_char(match: re.Match) -> str:
        return f"_x{ord(match[0]):04X}_"

    def build_table_xml(n_rows: int) -> str:
        ref_attr = f'ref="A1:{last_column}{n_rows + 1}"'
        return f"""<table {NAMESPACES} id="1" name="Report" displayName="Report" {ref_attr}>
            <autoFilter {ref_attr}/><tableColumns count="{len(headers)}">{table_cols_xml}</tableColumns>
            <tableStyleInfo name="TableStyleMedium9" showRowStripes="1"/></table>"""

    def build_workbook(xml_rows: Iterator[str]) -> bytes:
        buffer, n_rows = io.BytesIO(), 0
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            with io.TextIOWrapper(
                archive.open("xl/sheet.xml", "w"), "utf-8", newline=""
            ) as part:
                part.write(prefix)
                for chunk in batched(xml_rows, 1_000):
                    part.write(unsafe_char_regex.sub(escape_char, "".join(chunk)))
                    n_rows += len(chunk)
                part.write(suffix)
            for part_name, text in {
                **static_parts,
                "xl/table.xml": build_table_xml(n_rows),
            }.items():
                archive.writestr(part_name, text)
            archive.comment = b"\n"
        # Drop the last byte: the newline that the text writer appends becomes the ZIP comment.
        return buffer.getvalue()[:-1]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        xml_rows = chain.from_iterable(batch.column(0).to_pylist() for batch in batches)
        for first_row in xml_rows:
            remaining_rows = islice(xml_rows, rows_per_file - 1)
            yield pa.record_batch(
                {"book": [build_workbook(chain([first_row], remaining_rows))]}
            )

    return serialize_partition


def _build_static_parts(sheet_name: str) -> dict[str, str]:
    def build_relationships(**targets: str) -> str:
        items = "".join(
            f'<Relationship Id="{rel_type}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="/xl/{target}.xml"/>'
            for rel_type, target in targets.items()
        )
        return (
            f'<Relationships xmlns="{PACKAGE_NS}/relationships">{items}</Relationships>'
        )

    mime_prefix = "application/vnd.openxmlformats"
    overrides = "".join(
        f'<Override PartName="/xl/{part}.xml" '
        f'ContentType="{mime_prefix}-officedocument.spreadsheetml.{content_type}+xml"/>'
        for part, content_type in CONTENT_TYPES.items()
    )
    return {
        "[Content_Types].xml": f"""<Types xmlns="{PACKAGE_NS}/content-types">
            <Default Extension="rels" ContentType="{mime_prefix}-package.relationships+xml"/>
            {overrides}</Types>""",
        "_rels/.rels": build_relationships(officeDocument="workbook"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            worksheet="sheet", styles="styles"
        ),
        "xl/_rels/sheet.xml.rels": build_relationships(table="table"),
        "xl/styles.xml": STYLES,
        "xl/workbook.xml": f"""<workbook {NAMESPACES}>
            <sheets><sheet name={quoteattr(sheet_name)} sheetId="1" r:id="worksheet"/></sheets>
            </workbook>""",
    }


def _column_letters(column_number: int) -> str:
    quotient, remainder = divmod(column_number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
