"""Clean and normalize manually entered register text. "Space" always means U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_regex(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regex. ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def display_address(address: Column) -> Column:
    """Format an address for reports: null becomes empty and double spaces become single.

    Replacement is a single pass, so three or four spaces become two.
    """
    return F.replace(F.coalesce(address, F.lit("")), F.lit("  "), F.lit(" "))


def display_length(value: Column) -> Column:
    """Return a value's display length in code points. Null counts as four."""
    return F.coalesce(F.length(value.cast("string")), F.lit(4))


def display_width(max_length: Column, header: str) -> Column:
    """Return a column width that fits the longest value and the header, plus two for padding."""
    return F.greatest(max_length, F.lit(len(header))) + 2


def address_key(address: Column) -> Column:
    """Normalize an address for matching: lowercase, no commas, single spaces."""
    return F.trim(F.regexp_replace(F.lower(address), "[ ,]+", " "))


def normalize_case_number(case_no: Column) -> Column:
    """Normalize a case number for matching: trim, uppercase and replace slashes with dashes."""
    return F.replace(F.upper(F.btrim(case_no, F.lit(" \t"))), F.lit("/"), F.lit("-"))


def parse_area(text: Column) -> Column:
    """Parse a manually entered area with a decimal comma or point, returning null if invalid."""
    number = F.replace(F.trim(text), F.lit(","), F.lit("."))
    return F.when(
        matches_regex(number, r"[0-9]{1,9}(\.[0-9]{1,2})?"),
        number.try_cast("decimal(11,2)"),
    )
