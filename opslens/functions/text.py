"""Text rules shared by several jobs, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a planned-work host name after cleaning.
HOST_NAME_CHARS = "A-Za-z0-9.,-"

# A letter or digit of any script (Unicode-aware \w without the underscore).
HAS_WORD_CHAR = r"[\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_word_char(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(HAS_WORD_CHAR), F.lit(False))


def clean_host_list(c: Column | str, keep: str = HOST_NAME_CHARS) -> Column:
    """Split a free-text host list into names.

    Line breaks become commas, every character outside ``keep`` is removed,
    the text is split on commas and empty names are dropped.  A null list
    gives an empty array.
    """
    commas = F.regexp_replace(_col(c), r"\r\n|\r|\n", ",")
    kept = F.regexp_replace(commas, f"[^{keep}]", "")
    parts = F.split(F.coalesce(kept, F.lit("")), ",")
    return F.filter(parts, lambda x: x != "")


def like_pattern(wildcard: Column | str) -> Column:
    """Turn a ``*`` wildcard term into a LIKE pattern matching it literally otherwise."""
    escaped = F.regexp_replace(_col(wildcard), r"([\\%_])", r"\\$1")
    return F.regexp_replace(escaped, r"\*", "%")


def sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def is_json_document(c: Column) -> Column:
    """True for exactly one valid JSON value of any size; repeated keys are valid, trailing text isn't."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1, F.lit(False))
