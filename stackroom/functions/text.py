"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII information separators, for use in a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def collapse_white_space(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def clean_review_text(text: Column | str) -> Column:
    """Remove line feeds, which concatenates the adjacent words, then collapse whitespace."""
    return collapse_white_space(F.replace(text, F.lit("\n")))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def clean_name(text: Column | str) -> Column:
    """Normalize whitespace in a name, returning null if the result is empty."""
    return empty_to_null(collapse_white_space(text))


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase free text for use as a grouping key, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def region_of(address: Column | str) -> Column:
    """Extract the normalized region from the last line of a postal address."""
    return normalize_category(F.substring_index(address, "\n", -1))
