"""Cluster case titles by type of building work.

Titles are too short to share many words, but related words such as "carport" and "garage" appear in
similar contexts ("put up"). Each word is therefore represented by a co-occurrence vector, and each
title by the sum of its word vectors. Titles with the same set of words share a ``wording`` key and
are clustered as one weighted point.

There is no minimum word frequency. Feature hashing maps words to vector dimensions and all word
tables stay distributed, so the vocabulary has no size limit.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.learning.terms import LETTER, words
from casetide.operators.frames import literal_table
from casetide.operators.skew import join_to_unique
from casetide.sources.folders import materialize
from casetide.sources.tables import CASES

TOPICS = 20
SUBCLUSTERS_PER_TOPIC = 5
OTHER_TOPIC = "other"
WORDS_PER_NAME = 3
MIN_NAME_SCORE = 0.2
"""Minimum score for a word to appear in a topic name, as a fraction of the top word's score."""

STREET = rf"(?<!{LETTER}){LETTER}++ (?=[0-9])"
"""Matches a word directly before a number, which names a location rather than a type of work."""

DIMENSIONS = 256
PRECISION = 10_000
"""Fixed-point scale for vectors. Components are rounded so that sums are order-independent."""

TOLERANCE = 1e-4
"""K-means converges when no centroid moves by more than this cosine distance."""

TEXTS_PER_TASK = 50_000


def title_topic_clusters(
    spark: SparkSession, source: str, topics: int = TOPICS
) -> DataFrame:
    """Assign each case to one of at most ``topics`` topics, named after their top-scoring words.

    ``topic_no`` starts at 1, in descending order of topic size. Titles with no word of at least
    four letters get topic 0, ``other``.
    """
    cases = CASES.read(spark, source).select("case_id", "title").distinct()
    terms = F.array_sort(words(F.regexp_replace("title", STREET, ""), min_length=4))
    cases = cases.select("case_id", terms.alias("terms"))
    cases = materialize(cases.withColumn("wording", F.sha1(F.array_join("terms", " "))))
    term_sets = materialize(
        cases.where("size(terms) > 0").groupBy("wording", "terms").count()
    )
    if not (n_term_sets := term_sets.count()):
        return cases.selectExpr("case_id", "0 AS topic_no", f"'{OTHER_TOPIC}' AS topic")

    vectors = _build_word_vectors(term_sets, cases.count())
    clusters = _cluster(_with_summed_vectors(term_sets, vectors), n_term_sets, topics)
    topic_names = F.broadcast(_name_clusters(_explode_words(clusters, vectors)))
    topic_lookup = clusters.select("wording", "cluster").join(topic_names, "cluster")
    return join_to_unique(
        cases.drop("terms"), topic_lookup, "wording", "left"
    ).selectExpr(
        "case_id",
        "coalesce(topic_no, 0) AS topic_no",
        f"coalesce(topic, '{OTHER_TOPIC}') AS topic",
    )


def _build_word_vectors(term_sets: DataFrame, n_cases: int) -> DataFrame:
    """Compute each word's inverse document frequency (``rarity``) and co-occurrence ``vector``."""

    def aggregate_context(features_df: DataFrame, component_expr: str) -> DataFrame:
        """Sum features per word, L1-normalize, and apply ``component_expr`` to each ``share``."""
        summed = _rounded_vector_sum(
            "features", F.expr("double(count * ceil(100 / size(terms)))")
        )
        normalized = "aggregate(summed, 0D, (a, b) -> a + b, sum -> transform(summed, n -> n / sum))"
        vector = F.expr(
            f"transform({normalized}, share -> rint({PRECISION} * {component_expr}))"
        )
        return materialize(
            features_df.withColumn("word", F.explode("terms"))
            .groupBy("word")
            .agg(
                summed.alias("summed"),
                F.log1p(n_cases / F.sum("count")).alias("rarity"),
            )
            .select("word", "rarity", array_to_vector(vector).alias("vector"))
        )

    hashing_tf = HashingTF(
        numFeatures=DIMENSIONS, inputCol="terms", outputCol="features"
    )
    first_order = aggregate_context(hashing_tf.transform(term_sets), "share")
    # Second-order co-occurrence also captures words that are used interchangeably.
    return aggregate_context(
        _with_summed_vectors(term_sets, first_order), "rarity * sqrt(share)"
    )


def _rounded_vector_sum(vector_col: str, weight: Column | None = None) -> Column:
    summed = vector_to_array(Summarizer.sum(F.col(vector_col), weight))
    return F.transform(summed, lambda x: F.rint(x))


def _explode_words(term_sets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Explode term sets to one row per ``word`` and join each word's vector and IDF."""
    exploded = term_sets.selectExpr(
        "*", "size(terms) AS n_words", "explode(terms) AS word"
    )
    exploded = exploded.drop("terms")
    return join_to_unique(exploded, vectors, "word")


def _with_summed_vectors(term_sets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``features``, the sum of the word vectors in each term set."""
    features = array_to_vector(_rounded_vector_sum("vector")).alias("features")
    return term_sets.join(
        _explode_words(term_sets, vectors).groupBy("wording").agg(features), "wording"
    )


def _cluster(points: DataFrame, n_points: int, topics: int) -> DataFrame:
    """Assign a ``cluster`` to each term set and drop its features.

    K-means initialization ignores point weights, which would waste topics on rare term sets. To
    avoid this, fit several subclusters per topic and then merge them.
    """
    spark = points.sparkSession
    n_partitions = math.ceil(n_points / TEXTS_PER_TASK)
    # Seeded initialization depends on row order, so partition and sort deterministically.
    points = (
        materialize(points)
        .repartition(n_partitions, "wording")
        .sortWithinPartitions("wording")
    )
    model = KMeans(
        k=topics * SUBCLUSTERS_PER_TOPIC,
        distanceMeasure="cosine",
        weightCol="count",
        predictionCol="piece",
        initMode="random",
        tol=TOLERANCE,
        maxIter=2**31 - 1,
        seed=0,
    ).fit(points)
    subclusters = materialize(model.transform(points).drop("features"))
    sizes = dict(subclusters.groupBy("piece").sum("count").take(model.getK()))
    cluster_map = _merge_closest_clusters(model.clusterCenters(), sizes, topics)
    clusters = F.broadcast(
        literal_table(spark, cluster_map.items(), "piece int, cluster int")
    )
    return subclusters.join(clusters, "piece").drop("piece")


def _merge_closest_clusters(
    centroids: list[np.ndarray], sizes: dict[int, int], topics: int
) -> dict[int, int]:
    """Map subclusters to clusters by agglomerative merging, preferring close and small clusters."""
    clusters = [[idx] for idx in sorted(sizes)]
    while len(clusters) > topics:
        weights = np.array(
            [sum(sizes[idx] for idx in members) for members in clusters], dtype=float
        )
        means = np.array(
            [
                sum(sizes[idx] * centroids[idx] for idx in members)
                for members in clusters
            ]
        )
        means /= np.linalg.norm(means, axis=1, keepdims=True)
        costs = (1 - means @ means.T) / np.sqrt(np.add.outer(1 / weights, 1 / weights))
        np.fill_diagonal(costs, np.inf)
        target_idx, source_idx = sorted(np.unravel_index(costs.argmin(), costs.shape))
        clusters[target_idx] += clusters.pop(source_idx)
    return {
        idx: cluster_id
        for cluster_id, members in enumerate(clusters)
        for idx in members
    }


def _name_clusters(cluster_words: DataFrame) -> DataFrame:
    """Return one row per cluster with its topic number and name."""
    term_freq = F.expr("count / n_words").cast("decimal(28,6)")
    term_freqs = cluster_words.groupBy("cluster", "word", "rarity").agg(
        F.sum(term_freq).alias("share")
    )
    rank_window = Window.partitionBy("cluster").orderBy(F.desc("score"), F.desc("word"))
    top_words = (
        term_freqs.withColumn("score", F.expr("share * rarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= WORDS_PER_NAME)
        .groupBy("cluster")
        .agg(F.expr("sort_array(collect_list((score, word)), false) AS ranked"))
    )
    name_words = (
        f"filter(ranked, item -> item.score >= {MIN_NAME_SCORE} * ranked[0].score).word"
    )
    return (
        top_words.join(
            term_freqs.groupBy("cluster").agg(F.sum("share").alias("size")), "cluster"
        )
        .withColumn("topic", F.expr(f"array_join({name_words}, ', ')"))
        .selectExpr(
            "cluster",
            "topic",
            "row_number() OVER (ORDER BY size DESC, topic) AS topic_no",
        )
    )
