"""Connected components over integer ids, each labelled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.tasks import ship_package
from casetide.operators.graph import label_components
from casetide.operators.skew import get_hot_key_threshold, join_lookup
from casetide.sources.folders import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``node`` to ``component_id`` mapping for the edges ``a``-``b``.

    Spark contracts the graph until the remaining edge count is small enough for a single task.
    """
    spark = edges.sparkSession
    ship_package(spark)
    labels = materialize(
        label_components(edges, get_hot_key_threshold(spark), _label_components_in_task)
    )
    if labels.where("node < leader").isEmpty():
        return labels.select("node", F.col("leader").alias("component_id"))
    min_ids = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("component_id"))
    )
    return materialize(
        join_lookup(labels, min_ids, "leader").select("node", "component_id")
    )


class UnionFind:
    """Vectorized union-find over ``0 .. size - 1`` that processes edges in batches.

    A task that finds many edges among few nodes can emit just this spanning forest, which
    preserves connectivity with fewer edges than nodes.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair. The root of a set is its smallest element."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all non-root nodes and the ids of their roots."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return ids[non_roots], ids[self.roots[non_roots]]


def _label_components_in_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            nodes, endpoints = np.unique(
                np.hstack(edge_arrays).ravel(), return_inverse=True
            )
            union_find = UnionFind(len(nodes))
            union_find.link(*np.split(endpoints, 2))
            yield pa.record_batch({"node": nodes, "leader": nodes[union_find.roots]})

    return edges.coalesce(1).mapInArrow(label_partition, "node bigint, leader bigint")
