"""Tests for Hilbert curve indexing, balanced contiguous sharding and partition pruning."""

import zlib
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from casetide.llm.queries import document_shards
from casetide.llm.sharding import (
    hilbert_shards,
    read_shards,
    with_curve_index,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan, collect_row_counts, settings


def assert_balanced_contiguous_shards(rows, n_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [Counter(row.shard for row in rows)[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = list("wxyz"[:dimensions])
    cells = [(cell, *cell) for cell in product(range(1 << bits), repeat=dimensions)]
    grid = table(
        spark, cells, ", ".join(["cell array<int>", *(f"{axis} int" for axis in axes)])
    )
    path = with_curve_index(grid, axes, bits).orderBy("curve_index").collect()
    assert [row.curve_index for row in path] == list(range(len(cells)))
    assert all(
        sum(abs(p - q) for p, q in zip(a.cell, b.cell)) == 1 for a, b in pairwise(path)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, output):
    start = date(2024, 1, 1)
    cells = product(
        (start + timedelta(days) for days in range(32)), (2**n for n in range(32))
    )
    df = table(spark, cells, "day date, size bigint").withColumn("doc_id", F.lit(0))
    write_shards(hilbert_shards(df, ["day", "size"], 16), ["day", "size"], output)
    for ranges in ({"day": (start, start + timedelta(7))}, {"size": (2**8, 2**15)}):
        filtered_df = read_shards(spark, output, ranges)
        assert (
            filtered_df.count() == 256
            and filtered_df.select("shard").distinct().count() == 4
        )
        assert "PartitionFilters: [shard" in get_query_plan(filtered_df)


def test_hot_key_is_split_across_shards_regardless_of_input_partitioning(spark):
    df = spark.range(999).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'hot', id % 20 || '') source"
    )
    sharded = hilbert_shards(df, ["source"], 9)
    assert_balanced_contiguous_shards(sharded.collect(), 9)
    assert sharded.where("source = 'hot'").select("shard").distinct().count() == 3
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_row_counts(
            hilbert_shards(df.repartition(5), ["source"], 9)
        ) == collect_row_counts(sharded)


def test_sharding_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = documents(
        spark, [(1, "a", None, None)] * 3 + [(None, None), (2, "b", "de", "")]
    )
    sharded = hilbert_shards(
        with_conflicting_columns(docs, "Shard"), ["lang", "count"], 8
    ).collect()
    assert len(sharded) == 5
    assert_balanced_contiguous_shards(sharded, 8)
    assert_columns_preserved(sharded)


def test_empty_input_produces_no_shards(spark, output):
    write_shards(hilbert_shards(documents(spark, []), ["lang"], 4), ["lang"], output)
    assert read_shards(spark, output, {"lang": ("a", "z")}).isEmpty()


def test_query_computes_size_checksum_and_shard_without_python_udfs(spark, tmp_path):
    texts = dict(enumerate([*EDGE_CASE_TEXTS * 5, "é" * 1_000_000]))
    corpus = write_corpus(tmp_path, documents=documents(spark, texts.items()))
    sharded = document_shards(spark, corpus)
    assert_balanced_contiguous_shards(rows := sharded.collect(), 16)
    content = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in content.items()
    ]
    assert "Python" not in get_query_plan(sharded)
