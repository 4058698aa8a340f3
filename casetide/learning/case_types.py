"""Predict case types for cases that the report drops because their type is missing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.defaults import HOLD_OUT_FROM
from casetide.functions.dates import as_date, midnight
from casetide.learning.terms import words
from casetide.operators.frames import union_by_name
from casetide.operators.skew import get_hot_key_threshold, join_to_unique, join_lookup
from casetide.session import shuffle_partitions
from casetide.sources.folders import materialize
from casetide.sources.tables import CASE_INFO, CASES

PRIOR_CASES = 4
"""Smoothing pseudo-count per term, distributed by class prior. It limits the influence of rare
terms, such as a street name seen once, so no minimum term frequency is needed."""

ALL_CASES_TERM = ""
"""Sentinel term added to every case so that the majority class is always a candidate."""

MAX_BROADCAST_WEIGHTS = 2_000_000
"""Maximum number of model weights to broadcast, at 16 bytes each. The rest are joined."""

VOTES_PER_TASK = 1_000_000
"""Target number of weights summed per task, so that the aggregation fits in memory."""


def case_type_classifier(
    spark: SparkSession, source: str, hold_out_from: date | str = HOLD_OUT_FROM
) -> DataFrame:
    """Train a case type classifier on titles and subject codes, and score the remaining cases.

    A case is labelled if its info rows agree on one type. The model trains on labelled cases dated
    before ``hold_out_from``. Every other case has the role ``test`` or ``unlabelled``.

    The model is naive Bayes over all words and codes. It is stored as a table of co-occurring terms
    and types and joined to the cases, so it has no size limit. Predictions are deterministic
    regardless of partitioning.
    """
    case_type = F.expr("nullif(trim(case_type), '')")
    label = F.when(F.min(case_type) == F.max(case_type), F.min(case_type)).alias(
        "label"
    )
    labels = CASE_INFO.read(spark, source).groupBy("case_id").agg(label)
    code_term = F.expr("'code:' || coalesce(trim(class_code), '')")
    is_before_holdout = F.col("case_ts") < midnight(as_date(hold_out_from))
    cases = materialize(
        CASES.read(spark, source)
        .dropDuplicates(["case_id"])
        .join(labels, "case_id", "left")
        .select(
            "case_id",
            "label",
            (is_before_holdout & F.col("label").isNotNull())
            .eqNullSafe(True)
            .alias("trains"),
            F.array_append(words("title", min_length=2), code_term).alias("terms"),
        )
    )
    return _predict(cases.where("trains"), cases.where("NOT trains")).selectExpr(
        "case_id",
        "if(label IS NULL, 'unlabelled', 'test') AS role",
        "label",
        "predicted_type",
        "confidence",
    )


def _predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit the model and predict each case's type, scored as log prior plus summed term weights.

    A type seen with none of the case's terms keeps its prior, so it cannot beat the majority class.
    """
    n_cases = train_df.count()
    if not n_cases:
        null_predictions = (
            "string(NULL) AS predicted_type",
            "double(NULL) AS confidence",
        )
        return scoring_df.selectExpr("*", *null_predictions)

    labelled = train_df.withColumnRenamed("label", "type")
    priors = labelled.groupBy("type").agg((F.count("*") / n_cases).alias("share"))
    priors = materialize(priors.withColumn("type_no", F.monotonically_increasing_id()))
    terms = F.explode(F.array_append("terms", ALL_CASES_TERM)).alias("term")
    votes = _explode_votes(
        scoring_df.select("case_id", "label", terms),
        _fit_term_weights(labelled, priors),
    )
    weight_sums = votes.groupBy("case_id", "label", "type_no").agg(
        F.sum("weight").alias("weight")
    )
    unseen_mass = "greatest(1 - aggregate(types.share, 0D, (a, b) -> a + b), 0) * exp(-types[0].score)"
    normalizer = f"aggregate(types.score, {unseen_mass}, (total, own) -> total + exp(own - types[0].score))"
    return (
        join_lookup(weight_sums, priors, "type_no")
        .selectExpr("*", "ln(share) + weight AS score")
        .groupBy("case_id", "label")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(score, type, share)), false) AS types"
            )
        )
        .selectExpr(
            "*", "types[0].type AS predicted_type", f"1 / {normalizer} AS confidence"
        )
    )


def _fit_term_weights(labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Return a ``weights`` map per ``term``, keyed by the ``type_no`` of each co-occurring type.

    Weights use Cestnik's m-estimate and are stored as decimals so that sums are order-independent.
    """
    counts = (
        labelled.select("type", F.explode("terms").alias("term"))
        .groupBy("type", "term")
        .count()
    )
    majority_class = priors.orderBy(F.desc("share"), "type").limit(1)
    weight = F.expr(
        f"CAST(log1p(count / share / {PRIOR_CASES}) AS decimal(8, 6)) AS weight"
    )
    return (
        join_lookup(counts, priors, "type")
        .unionByName(
            majority_class.withColumns(
                {"term": F.lit(ALL_CASES_TERM), "count": F.lit(0)}
            )
        )
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("type_no", weight))).alias(
                "weights"
            )
        )
    )


def _explode_votes(case_terms: DataFrame, model: DataFrame) -> DataFrame:
    """Return one vote (``type_no``, ``weight``) per case, term and type, partitioned by case.

    Votes far outnumber cases, so they are exploded after the shuffle, in the task that sums them.
    Hot terms (those with the most votes) get their weights there through a broadcast join. All
    other terms are joined to their weights before the shuffle.
    """
    spark = case_terms.sparkSession
    term_weights = model.join(case_terms.groupBy("term").count(), "term")
    term_weights = materialize(
        term_weights.selectExpr("term", "weights", "count * size(weights) AS n_votes")
    )
    n_votes, max_types = term_weights.selectExpr(
        "sum(n_votes)", "max(size(weights))"
    ).first()
    n_partitions = max(shuffle_partitions(spark), (n_votes or 0) // VOTES_PER_TASK + 1)
    n_hot_terms = min(
        get_hot_key_threshold(spark), MAX_BROADCAST_WEIGHTS // (max_types or 1)
    )

    hot_terms = term_weights.orderBy(F.desc("n_votes"), "term").limit(n_hot_terms)
    hot_terms = F.broadcast(
        materialize(hot_terms.selectExpr("term", "weights AS common_weights"))
    )
    rare_term_rows = join_to_unique(
        case_terms.join(hot_terms, "term", "left_anti"), term_weights, "term"
    )
    weights = F.explode(F.coalesce("weights", "common_weights")).alias(
        "type_no", "weight"
    )
    return (
        union_by_name([case_terms.join(hot_terms, "term", "left_semi"), rare_term_rows])
        .repartition(n_partitions, "case_id")
        .join(hot_terms, "term", "left")
        .select("case_id", "label", weights)
    )
