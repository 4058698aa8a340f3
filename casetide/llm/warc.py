"""Write and read web pages as sharded WARC archives that are byte-identical across runs.

Each file is written under a temporary name and renamed when complete. The final name ends in a
content hash, so task retries are idempotent. The manifest is committed last, and readers see only
the files it lists.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.llm.ordering import step_function, with_offset
from casetide.llm.tasks import SLICE_BYTES, ship_package, utf8
from casetide.llm.warc_records import (
    CorruptArchiveError,
    Page,
    RecordBuilder,
    parse_page,
    parse_records,
)
from casetide.operators.frames import union_by_name
from casetide.operators.skew import join_lookup
from casetide.sources.folders import SharedPath, materialize

MIN_SHARDS = 16
MAX_SHARDS = 1 << 16
"""Caps the range boundaries in the plan. Shards then grow, which is safe as writes are streamed."""

SHARD_BYTES = 1 << 28
HEADER_BYTES = 500
MANIFEST_SCHEMA = (
    "file string, shard int, part int, n_pages bigint, bytes bigint, sha256 string, "
    "first_url string, last_url string"
)
PAGES_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, file string"
)


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    shards: int | None = None,
    file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are sorted by URL and id and range-partitioned into ``shards`` shards of equal byte
    size, by default one per 256 MiB. Boundaries are computed from all records, never a sample, and
    may split a host. A shard rolls over to a new file before its compressed size would exceed
    ``file_bytes``; a larger record gets its own file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Payloads are shuffled once.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null id
    stays null. Duplicate rows each produce a record, differing only in record id. Empty input
    produces an empty manifest, and other columns are ignored. After a failure, retry with the same
    ``archive_dir``. Raises ``FileExistsError`` if it already contains a manifest.
    """
    spark = pages_df.sparkSession
    if shards is not None and not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"Give 1 to {MAX_SHARDS} shards")
    if SharedPath(spark, f"{archive_dir}/manifest").exists():
        raise FileExistsError(f"{archive_dir} already holds an archive")
    ship_package(spark)

    page_id = F.col("page_id").cast("long")
    records_df = pages_df.select("url", page_id, utf8("html").alias("payload"))
    records_df = records_df.withColumn("digest", F.sha1("payload"))
    size = (F.length("payload") + HEADER_BYTES).alias("size")
    index_df = materialize(records_df.select(*Page._fields, size))

    offsets_df, total_bytes = with_offset(index_df, Page._fields, weight="size")
    shards = shards or min(MAX_SHARDS, max(MIN_SHARDS, -(-total_bytes // SHARD_BYTES)))
    key = F.struct(*Page._fields)
    step = F.expr(f"int(offset div {total_bytes // shards + 1}L) AS step")
    shard = step_function(offsets_df.groupBy(step).agg(F.min(key).alias("key")), key)

    # Sort each revisit marker directly before its page to avoid a join against the payloads.
    revisits_df = _find_revisits(
        index_df.where(F.col("size") >= min_revisit_bytes + HEADER_BYTES)
    )
    sharded_df = (
        union_by_name([records_df, revisits_df])
        .withColumn("shard", shard)
        .repartitionById(shards, "shard")
    )
    sorted_df = sharded_df.sortWithinPartitions(*Page._fields, F.isnull("original"))

    builder = RecordBuilder(
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}", compression_level
    )
    uri = SharedPath(spark, archive_dir).uri
    schema = _arrow_schema(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = _write_shard(
                uri, shard_id, _iter_gzip_members(rows, builder), builder, file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    staging_path = f"{archive_dir}/_manifest-{uuid.uuid4().hex}.open"
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(staging_path)
    SharedPath(spark, staging_path).rename("manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per file of a committed archive, with its size, checksum and URL range."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{archive_dir}/manifest")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read one row per page, using one task per file. Revisits have ``refers_to`` but no payload.

    A digest or page count mismatch raises :class:`CorruptArchiveError` in the task.
    """
    ship_package(spark)
    uri = SharedPath(spark, archive_dir).uri
    schema = _arrow_schema(PAGES_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            pages, buffered_bytes = [], 0
            for page in _read_file(uri, entry["file"], entry["n_pages"]):
                pages.append(page)
                buffered_bytes += len(page["payload"] or b"") + HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, schema)

    manifest_df = read_manifest(spark, archive_dir).select("file", "n_pages")
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    ).mapInArrow(read_partition, PAGES_SCHEMA)


class _ShardFileWriter:
    """Writes one shard file under a temporary name, hidden from readers until committed."""

    def __init__(self, uri: str, shard: int, part: int, builder: RecordBuilder):
        self._files, self._folder = _resolve_filesystem(uri)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/_{shard:05}-{part:05}-{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(self._path, None, SLICE_BYTES)
        self._checksum = hashlib.sha256()
        self.entry = {"shard": shard, "part": part, "n_pages": 0, "bytes": 0}
        self._write(builder.info(shard, part))

    def add(self, page: Page, member: bytes) -> None:
        self._write(member)
        self.entry["n_pages"] += 1
        self.entry["last_url"] = page.url
        self.entry.setdefault("first_url", page.url)

    def commit(self) -> dict:
        """Move the file to its final path and return its manifest entry."""
        self._stream.close()
        checksum = self._checksum.hexdigest()
        name = f"pages-{self.entry['shard']:05}-{self.entry['part']:05}-{checksum[:16]}.warc.gz"
        final_path = f"{self._folder}/{name}"
        if self._files.get_file_info(final_path).type == FileType.NotFound:
            self._files.move(self._path, final_path)
        else:
            self._files.delete_file(self._path)
        return self.entry | {"file": name, "sha256": checksum}

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.entry["bytes"] += len(member)


def _find_revisits(index_df: DataFrame) -> DataFrame:
    """Return pages whose payload duplicates a later page's, with the last one as ``original``."""
    original = F.max(F.struct("page_id", "url")).alias("original")
    digests_df = index_df.groupBy("digest").agg(original, F.count("*").alias("n"))
    duplicate_digests_df = materialize(digests_df.where("n > 1").drop("n"))
    revisits_df = join_lookup(index_df, duplicate_digests_df, "digest").where(
        "struct(page_id, url) != original"
    )
    return revisits_df.select(*Page._fields, "original")


def _iter_gzip_members(
    rows: Iterable[dict], builder: RecordBuilder
) -> Iterator[tuple[Page, bytes]]:
    for key, page_rows in groupby(rows, itemgetter(*Page._fields)):
        page = Page(*key)
        original = None
        occurrences = count()
        for row in page_rows:
            if row["original"]:
                original = page._replace(**row["original"])
            else:
                yield page, builder.page(
                    page, row["payload"], original, next(occurrences)
                )


def _write_shard(
    uri: str,
    shard: int,
    members: Iterable[tuple[Page, bytes]],
    builder: RecordBuilder,
    file_bytes: int,
) -> Iterator[dict]:
    writer = _ShardFileWriter(uri, shard, 0, builder)
    for page, member in members:
        if writer.entry["n_pages"] and writer.entry["bytes"] + len(member) > file_bytes:
            yield writer.commit()
            writer = _ShardFileWriter(uri, shard, writer.entry["part"] + 1, builder)
        writer.add(page, member)
    yield writer.commit()


def _read_file(uri: str, name: str, n_pages: int) -> Iterator[dict]:
    fs, archive_dir = _resolve_filesystem(uri)
    n_read = 0
    with fs.open_input_stream(f"{archive_dir}/{name}", None) as raw, gzip.open(
        raw
    ) as stream:
        for headers, block in parse_records(stream):
            if headers["WARC-Type"] != "warcinfo":
                n_read += 1
                yield parse_page(headers, block) | {"file": name}
    if n_read != n_pages:
        raise CorruptArchiveError(
            f"{name} has {n_read} pages, but the manifest says {n_pages}"
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping ``s3a://`` to ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
