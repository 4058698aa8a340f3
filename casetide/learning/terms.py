"""Tokenization of case titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER = r"[\p{L}\p{M}]"


def words(text: str | Column, min_length: int) -> Column:
    """Tokenize the full text into distinct lowercase words. Null yields an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowered, F.lit(f"{LETTER}{{{min_length},}}"), 0)
    )
