"""Sample a corpus to match target token shares across several columns at once.

Shares by source, language and topic cannot be set independently, because adjusting one shifts the
others. Iterative proportional fitting (raking) scales the sampling rates one column at a time and
repeats until all shares converge. Rates are capped during fitting (Deville and Särndal, 1992), so
rare categories are exhausted rather than oversampled without limit.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.rows import null_safe_key, pack, unpack, with_fields
from casetide.llm.tasks import map_texts, ship_package
from casetide.operators.frames import alias_columns
from casetide.operators.skew import get_hot_key_threshold, join_lookup
from casetide.sources.folders import materialize

logger = logging.getLogger(__name__)

KEYWORD_BYTES = 6
RAKING_SCHEMA = "cell string, rate double, error double"


@dataclass(frozen=True)
class FixedShares:
    """Fixed token shares per value, as relative weights. Unlisted values get zero weight."""

    weights: Mapping[object, float]

    def weight(self, value: Column, tokens: Column) -> Column:
        weight = F.when(F.lit(False), 0.0)
        for category, share in self.weights.items():
            weight = weight.when(value.eqNullSafe(category), float(share))
        return weight.otherwise(0.0)


@dataclass(frozen=True)
class TemperatureShares:
    """Shares proportional to ``tokens ** power``: 1 keeps the corpus distribution, 0 is uniform."""

    power: float

    def weight(self, value: Column, tokens: Column) -> Column:
        return F.pow(tokens, F.lit(self.power))


@dataclass(frozen=True)
class RakingConfig:
    """Sampling rate cap and stopping criteria for raking.

    ``copies`` caps the expected number of copies per document. Fitting stops once the relative
    error of every share is within ``tolerance``. Targets can conflict, for example when a source
    has only one language. If fitting has not converged after ``sweeps`` iterations, the latest
    rates are used and a warning is logged.
    """

    copies: float = 1.0
    tolerance: float = 1e-4
    sweeps: int = 200


def with_tokens_and_topic(
    docs: DataFrame, topics: int = 16, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (full-text word count) and a heuristic ``topic`` for corpora lacking them.

    The topic is the document's most frequent long word, hashed into one of ``topics`` buckets. Ties
    are broken by first occurrence. Texts without a long word, including null and empty texts, get a
    null topic.
    """
    profile = map_texts(
        text, "n_tokens bigint, topic int", partial(_profile_text, topics=topics)
    )
    return with_fields(docs, profile)


def with_sample(
    docs: DataFrame,
    targets: Mapping[str, FixedShares | TemperatureShares],
    token_share: float,
    raking: RakingConfig = RakingConfig(),
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each document's calibrated sampling ``rate`` and the number of ``copies`` sampled.

    In expectation, the sample contains ``token_share`` of the corpus's tokens, distributed over
    each column as specified in ``targets``. A value with too few tokens is exhausted, and its
    shortfall is redistributed proportionally. The integer part of a rate gives guaranteed copies,
    and the fractional part is the probability of one more. The random draw is a hash of ``doc_id``,
    the token count and ``seed``, so it is reproducible on any cluster.

    Null is treated as a regular value. Null and negative token counts are treated as 0, and cells
    (combinations of values) with no tokens are not sampled. Duplicate rows are all counted and get
    the same draw. Other columns are preserved unless an output column overwrites them. They are
    materialized once and are not shuffled as long as there are few cells. Empty input returns no
    rows.
    """
    if not targets or token_share <= 0:
        raise ValueError("Give at least one target and a positive share of the tokens")
    ship_package(docs.sparkSession)
    axes = {f"axis{i}": name for i, name in enumerate(targets)}
    axis_cols = {axis: F.col(name) for axis, name in axes.items()}
    token_count = F.greatest(F.col(tokens).cast("long"), F.lit(0))
    draw = F.xxhash64(F.lit(seed), "doc_id", token_count) / 2.0**64 + 0.5
    packed = materialize(
        pack(
            docs,
            cell=null_safe_key(*targets),
            tokens=token_count,
            draw=draw,
            **axis_cols,
        )
    )

    total = F.sum("tokens").cast("double").alias("tokens")
    cell_totals = packed.groupBy("cell").agg(
        total, *(F.first(axis).alias(axis) for axis in axes)
    )
    cells = materialize(cell_totals.where("tokens > 0"))
    axis_targets = {axis: targets[name] for axis, name in axes.items()}
    cells = _with_token_targets(cells, axis_targets, token_share, raking.copies)
    rake = (
        _rake_in_task
        if cells.count() <= get_hot_key_threshold(docs.sparkSession)
        else _rake_distributed
    )
    rates = materialize(rake(cells, list(axes), raking))
    if (error := rates.agg(F.max("error")).first()[0] or 0) > raking.tolerance:
        logger.warning("The targets conflict: a share is off by %.2g of itself", error)

    docs_with_rates = join_lookup(packed, rates, "cell", "left").fillna(0.0, "rate")
    copies = F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    return unpack(docs_with_rates, rate=F.col("rate"), copies=copies)


def explode_sample(sampled: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_sample` into one row per sampled copy."""
    exploded = pack(
        sampled, copy=F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    )
    return unpack(exploded).drop("copies")


def _profile_text(text: bytes, topics: int) -> tuple[int, int | None]:
    words = text.lower().split()
    counts = Counter([word for word in words if len(word) >= KEYWORD_BYTES])
    return len(words), crc32(max(counts, key=counts.get)) % topics if counts else None


def _with_token_targets(
    cells: DataFrame,
    targets: Mapping[str, FixedShares | TemperatureShares],
    token_share: float,
    max_copies: float,
) -> DataFrame:
    """Return the cells with a join key and a target token count for their value on each axis."""
    keys = {axis: null_safe_key(F.lit(axis), axis) for axis in targets}
    axis_structs = [
        F.struct(
            F.lit(axis).alias("axis"),
            key.alias("key"),
            F.struct(*targets).alias("values"),
        )
        for axis, key in keys.items()
    ]
    margins = cells.select("tokens", F.inline(F.array(*axis_structs))).groupBy(
        "axis", "key"
    )
    margins = margins.agg(
        F.first("values").alias("values"), F.sum("tokens").alias("tokens")
    )
    weights = (
        F.when(
            F.col("axis") == axis, target.weight(F.col("values")[axis], F.col("tokens"))
        )
        for axis, target in targets.items()
    )
    max_tokens = F.col("tokens") * max_copies
    margins = materialize(
        margins.withColumns({"weight": F.coalesce(*weights), "most": max_tokens})
    )

    budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.select("cell", "tokens", *alias_columns(keys))
    for axis in targets:
        margin = margins.where(F.col("axis") == axis)
        target_tokens = F.least(
            "most", F.col("weight") * _tokens_per_weight(margin, budget)
        )
        cells = join_lookup(
            cells, margin.select("key", target_tokens).toDF(axis, f"{axis}_goal"), axis
        )
    return materialize(cells)


def _tokens_per_weight(margin: DataFrame, budget: float) -> float:
    """Find the tokens per unit weight by water-filling the budget, capping values at ``most``."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("most")
        capped_tokens, uncapped_weight = margin.agg(
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-9):
            return level
        level = next_level


def _rake_in_task(
    cells: DataFrame, axes: Sequence[str], raking: RakingConfig
) -> DataFrame:
    """Run raking in a single task. The caller must check that ``cells`` is small enough."""

    def rake(pdf: pd.DataFrame) -> pd.DataFrame:
        tokens = pdf["tokens"].to_numpy()
        weights = np.ones(len(pdf))
        margins = [
            (pd.factorize(pdf[axis])[0], pdf[f"{axis}_goal"].values) for axis in axes
        ]
        for _ in range(raking.sweeps):
            error = 0.0
            for codes, target in margins:
                actual = np.bincount(
                    codes, tokens * np.minimum(weights, raking.copies)
                )[codes]
                factor = np.divide(
                    target, actual, out=np.ones_like(actual), where=actual > 0
                )
                weights = np.minimum(weights * factor, raking.copies / raking.tolerance)
                error = max(
                    error, np.abs(np.where(actual > 0, factor, target == 0) - 1).max()
                )
            if error <= raking.tolerance:
                break
        rates = np.minimum(weights, raking.copies)
        return pd.DataFrame({"cell": pdf["cell"], "rate": rates, "error": error})

    def rake_partition(batches):
        if pdfs := list(batches):
            yield rake(pd.concat(pdfs).sort_values("cell"))

    return cells.coalesce(1).mapInPandas(rake_partition, RAKING_SCHEMA)


def _rake_distributed(
    cells: DataFrame, axes: Sequence[str], raking: RakingConfig
) -> DataFrame:
    """Run raking on any number of cells, using an aggregation and a join for each step."""
    rate = F.least("weight", F.lit(raking.copies))
    factor = F.expr("try_divide(goal, got)")
    weight = F.least(
        F.col("weight") * F.coalesce(factor, F.lit(1)),
        F.lit(raking.copies / raking.tolerance),
    )
    max_error = F.max(F.abs(F.coalesce(factor, F.expr("double(goal = 0)")) - 1))
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(raking.sweeps):
        error = 0.0
        for axis in axes:
            actual = F.sum(F.col("tokens") * rate)
            target = F.first(f"{axis}_goal")
            margin = materialize(
                cells.groupBy(axis).agg(actual.alias("got"), target.alias("goal"))
            )
            error = max(error, margin.agg(max_error).first()[0])
            scaled = join_lookup(cells, margin, axis).withColumn("weight", weight)
            cells = materialize(scaled.drop("got", "goal"))
        if error <= raking.tolerance:
            break
    return cells.select("cell", rate.alias("rate"), F.lit(error).alias("error"))
