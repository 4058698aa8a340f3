"""Flag documents whose text statistics are outliers for their language and source."""

from collections import Counter
from collections.abc import Sequence
from itertools import count
from string import punctuation, whitespace
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.outliers import fit_ellipsoids, squared_distance
from casetide.llm.rows import null_safe_key, pack, unpack, with_fields
from casetide.llm.tasks import map_texts
from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
)
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Feature expressions mapped to their minimum scale. Most ratios are zero in typical prose, so
# without a floor a single digit would give an infinite distance. The square root stabilises the
# variance of each ratio. Document length itself is not penalised.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_marks / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.18,
}

SYMBOLS = "#*$%&|<>"
ASCII = bytes(range(128))
# Class flags for each ASCII character: non-whitespace, symbol, uppercase, digit, punctuation.
ASCII_CLASSES = np.array(
    [
        (c not in whitespace, c in SYMBOLS, c.isupper(), c.isdigit(), c in punctuation)
        for c in ASCII.decode()
    ],
    dtype=np.int64,
)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` counts for each full text. All are zero for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more
    than once. ``n_marks`` counts all punctuation and symbol characters, and ``n_symbols`` only
    those in ``SYMBOLS``.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_fields(docs, map_texts(text, schema, text_statistics))


def with_verdicts(
    stats_df: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    max_distance: float = 6.5,
    min_group_docs: int = 40,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of :func:`with_statistics`.

    A document fails the base rules if it has fewer than 50 words (including null and empty text) or
    if more than half of its words are repeats. Its distance is then null. Other documents are kept
    if their ``FEATURES`` are within Mahalanobis distance ``max_distance`` of their group's minimum
    covariance determinant estimate. Normally distributed data exceeds 6.5 once in two million.

    Groups with fewer than ``min_group_docs`` documents are pooled with other small groups that
    differ only in the last grouping column, e.g. all small sources of a language. Null is a valid
    group value. Duplicate documents and rows count once in the estimate and get the same result.
    Other columns pass through unless an output column overwrites them. They are materialized once
    and are not shuffled as long as there are few groups. Empty input returns no rows.
    """
    failed = F.expr(BASE_FAILED)
    vector = F.when(~failed, F.array(*map(F.expr, FEATURES)))
    join_keys = {
        "group": null_safe_key(*group_cols),
        "wider": null_safe_key(*group_cols[:-1]),
    }
    packed_df = materialize(
        pack(stats_df, base_failed=failed, vector=vector, **join_keys)
    )
    candidates = packed_df.where("NOT base_failed").select("group", "wider", "vector")

    pool = F.when(F.count("*") >= min_group_docs, F.col("group")).otherwise(
        F.col("wider")
    )
    pools = materialize(
        candidates.groupBy("group", "wider").agg(pool.alias("pool")).drop("wider")
    )
    points = materialize(
        join_lookup(candidates, pools, "group").select("pool", "vector").distinct()
    )
    models = join_lookup(pools, fit_ellipsoids(points, list(FEATURES.values())), "pool")

    scored_df = join_lookup(packed_df, materialize(models), "group", "left")
    scored_df = scored_df.withColumn(
        "distance", F.sqrt(squared_distance(len(FEATURES)))
    )
    return unpack(
        scored_df,
        base_failed=F.col("base_failed"),
        distance=F.col("distance"),
        kept=~F.col("base_failed") & (F.col("distance") <= max_distance),
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the counts for one UTF-8 text, in ``STATISTICS`` order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=len(ASCII))[
        : len(ASCII)
    ]
    word_chars, symbols, capitals, digits, punct = (histogram @ ASCII_CLASSES).tolist()
    for char, frequency in Counter(
        text.translate(None, ASCII).decode(errors="replace")
    ).items():
        word_chars += frequency
        capitals += frequency * char.isupper()
        digits += frequency * char.isdigit()
        punct += frequency * (category(char)[0] in "PS")
    repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        word_chars,
        symbols,
        *repeat_counts,
        len(lines),
        capitals,
        digits,
        punct,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    n_words = len(words)
    if n_words < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n_words)
    bigrams = word_ids[:-2] * n_words + word_ids[1:-1]
    if n_words**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_words + word_ids[2:]
    sorted_trigrams = np.sort(trigrams)
    repeated = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
    if not len(repeated):
        return 0
    is_repeated = (
        repeated.take(repeated.searchsorted(trigrams), mode="clip") == trigrams
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))
