"""Test global offsets and connected components against plain Python reference implementations."""

import random
from bisect import bisect_right
from itertools import accumulate, pairwise
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from casetide.llm.components import find_connected_components
from casetide.llm.ordering import step_function, with_offset
from casetide.llm.queries import archived_pages, deduplicated_lines, document_shards
from casetide.llm.tasks import map_text_slices, repartition_for_parallelism
from casetide.sources.folders import materialize
from tests.llm.support import min_node_by_component, table
from tests.support import collect_sorted_column, sample_source, settings


@pytest.mark.parametrize("weight", [None, "weight"])
def test_offsets_are_contiguous_across_range_partitions(spark, weight):
    df = spark.range(500).selectExpr("-id AS rank", "id % 7 AS weight")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df, total = with_offset(df, ["rank"], weight)
    actual = sorted(offsets_df.collect())
    sizes = (row.weight if weight else 1 for row in actual)
    assert [*(row.offset for row in actual), total] == list(
        accumulate(sizes, initial=0)
    )


@pytest.mark.parametrize("n_steps", [0, 1, 8, 13])
def test_step_function_matches_bisect_right(spark, n_steps):
    steps_df = spark.range(n_steps).selectExpr(
        "id + 1 AS step", "struct(3 * id + 2 AS at) AS key"
    )
    result_df = spark.range(45).select(
        step_function(steps_df, F.expr("struct(id AS at)"))
    )
    keys = range(2, 3 * n_steps, 3)
    assert [step for (step,) in result_df.collect()] == [
        bisect_right(keys, i) for i in range(45)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, either_size):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-60, 60), 120)))
    edges += [(500, leaf) for leaf in range(400, 480)] * 2
    edges += [tuple(rng.sample(range(1_000, 1_150), 2)) for _ in range(70)]
    result_df = find_connected_components(
        table(spark, [*edges, (7_000, 7_000)], "a bigint, b bigint")
    )
    assert sorted(result_df.collect()) == sorted(
        min_node_by_component([], edges).items()
    )


@pytest.mark.parametrize("query", [document_shards, deduplicated_lines, archived_pages])
def test_recomputing_lost_shuffle_output_is_deterministic(spark, query):
    result_df = query(spark, sample_source("sf0.001"))
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    ("n_rows", "n_files", "n_tasks"),
    [(50_000, 1, 4), (50_000, 2, None), (9, 1, None), (0, 1, None)],
)
def test_repartitions_only_large_inputs_with_few_files(spark, n_rows, n_files, n_tasks):
    scan_df = materialize(
        spark.range(0, n_rows, 1, n_files).selectExpr("sha2(string(id), 512) text")
    )
    with patch.object(SparkContext, "defaultParallelism", 4):
        result_df = repartition_for_parallelism(scan_df)
    assert (
        None if result_df is scan_df else result_df.rdd.getNumPartitions()
    ) == n_tasks
    assert collect_sorted_column(result_df, "text") == collect_sorted_column(
        scan_df, "text"
    )


def test_udf_receives_whole_texts_in_bounded_slices(spark):
    texts_df = spark.range(0, 100, 1, 1).selectExpr(
        "repeat('x', if(id = 50, 5000, 100)) AS text"
    )
    slice_size = map_text_slices(
        "text", "int", lambda texts: [len(texts)] * len(texts), slice_bytes=1_000
    )
    sizes = collect_sorted_column(texts_df.select(slice_size.alias("n")), "n")
    assert len(sizes) == 100 and max(sizes) == 10
