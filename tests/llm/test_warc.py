"""Tests for WARC round trips, deterministic output and failure recovery, using synthetic pages."""

import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import AnalysisException, PythonException

from casetide.llm.queries import PAGES, archived_pages
from casetide.llm.queries_sql import ARCHIVED_PAGES
from casetide.llm.warc import read_archive, write_archive
from casetide.sources.folders import SharedPath
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import settings


@pytest.fixture
def pages(spark):
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", prose("long", 300_000)]
    bodies += ["é" * 500, "x" * 999] * 3 + [prose("hot", 300)] * 40
    bodies += [prose(seed, 200) for seed in range(60)]
    urls = [
        "http://hot.example/",
        None,
        "",
        "http://a.example/æ ø\r\nWARC-Type: revisit",
    ]
    rows = ((i - 5, urls[i % 4], body) for i, body in enumerate(bodies))
    return table(spark, rows, PAGES.schema)


def read_archive_bytes(folder):
    return {
        file.name: file.read_bytes() for file in sorted(Path(folder).glob("*.warc.gz"))
    }


def parse_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode("ascii").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield headers
        content = decompressor.unused_data


def test_query_matches_reference_sql(spark, pages, tmp_path, either_size):
    corpus = write_corpus(tmp_path, pages=pages)
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/pages.parquet/*.parquet").create_view("pages")
    expected = connection.sql(ARCHIVED_PAGES).fetchall()
    assert sorted(archived_pages(spark, corpus).collect()) == sorted(expected)
    assert sum(row[3] == "revisit" for row in expected) == 41


def test_archive_is_sorted_split_by_size_matches_manifest_and_round_trips(
    spark, pages, tmp_path
):
    folder = str(tmp_path / "with space")
    manifest = sorted(
        write_archive(pages, folder, shards=60, file_bytes=6_000).collect()
    )
    files = read_archive_bytes(folder)
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert all(row.bytes <= 6_000 or row.n_pages == 1 for row in manifest)
    assert (
        len({row.shard for row in manifest}) > 3
        and max(row.part for row in manifest) > 1
    )

    records = [
        headers for content in files.values() for headers in parse_gzip_members(content)
    ]
    type_by_id = {
        headers["WARC-Record-ID"]: headers["WARC-Type"] for headers in records
    }
    assert len(type_by_id) == len(records)
    assert {
        type_by_id[h["WARC-Refers-To"]] for h in records if "WARC-Profile" in h
    } == {"response"}
    expected = pages.orderBy("url", "page_id").collect()
    assert [int(h["Page-ID"]) for h in records if "Page-ID" in h] == [
        row[0] for row in expected
    ]

    by_page = {row.page_id: row for row in read_archive(spark, folder).collect()}
    for page_id, _, html in expected:
        canonical_id = (
            page_id
            if by_page[page_id].refers_to is None
            else by_page[page_id].refers_to
        )
        assert by_page[canonical_id].payload == (html or "").encode()


def test_failed_write_is_not_committed_and_retry_is_byte_identical(
    spark, pages, output
):
    with patch.object(SharedPath, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        write_archive(pages, output)
    first_attempt = read_archive_bytes(output)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archive(spark, output)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_archive(pages.repartition(3), output)
    assert read_archive_bytes(output) == first_attempt
    assert not [file for file in Path(output).glob("*.open") if file.is_file()]
    with pytest.raises(FileExistsError):
        write_archive(pages, output)


def test_corrupted_payload_is_detected(spark, output):
    write_archive(
        table(spark, [(1, "http://a.example/", "right")], PAGES.schema), output
    )
    (file,) = Path(output).glob("*.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"right", b"wrong"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_archive(spark, output).collect()


def test_archive_preserves_duplicate_rows_and_null_ids(spark, output):
    rows = [
        (1, None, "x" * 1_000),
        (2, None, "x" * 1_000),
        (None, "u", "x" * 1_000),
    ] * 2
    write_archive(
        with_conflicting_columns(table(spark, rows, PAGES.schema), "digest"), output
    )
    result = read_archive(spark, output).select("page_id", "refers_to").collect()
    assert Counter(result) == {(1, 2): 2, (2, None): 2, (None, 2): 2}

    records = [
        headers
        for file in read_archive_bytes(output).values()
        for headers in parse_gzip_members(file)
    ]
    type_by_id = {
        headers["WARC-Record-ID"]: headers["WARC-Type"] for headers in records
    }
    assert len(type_by_id) == len(records)
    assert {
        type_by_id[h["WARC-Refers-To"]] for h in records if "WARC-Profile" in h
    } == {"response"}


def test_query_matches_reference_sql_on_duplicate_rows(spark, tmp_path):
    rows = [
        (1, "a", "x" * 1_000),
        (2, "b", "x" * 1_000),
        (3, "c", "short"),
        (4, None, None),
    ] * 3
    corpus = write_corpus(tmp_path, pages=table(spark, rows, PAGES.schema))
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/pages.parquet/*.parquet").create_view("pages")
    result = archived_pages(spark, corpus).collect()
    assert len(result) == len(rows)
    assert Counter(result) == Counter(connection.sql(ARCHIVED_PAGES).fetchall())


def test_empty_input_produces_empty_archive(spark, output):
    assert write_archive(table(spark, [], PAGES.schema), output).isEmpty()
    assert read_archive(spark, output).isEmpty()
