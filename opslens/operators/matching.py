"""Lookup-term matching between a table of terms and a table of entities.

Modes follow the monitoring API's search rules:

* ``exact``     - case-sensitive equality;
* ``substring`` - case-insensitive containment;
* ``prefix``    - case-insensitive starts-with;
* ``wildcard``  - ``*`` is any run of characters, everything else literal,
                  case-insensitive, over the whole field.

Every term has a needle, a piece of text that all its matches contain: the
whole value, its start, or a part of it.  An inverted index lists, for the hash
of every piece of exactly the lengths that needles have, the ids of the values
with that piece.  A term thus finds the ids of values that contain its whole
needle before any text is read, and a long text costs two numbers per piece,
not a copy.  Texts come back for the values found only; the full test then
settles terms with inner ``*``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions.text import like_pattern

# A wildcard term is looked up by its start if that has so many characters, else by its longest literal run.
START = 8


def match_predicate(value: Column, term: Column, mode: Column) -> Column:
    """The match test of one (value, term, mode) triple."""
    lv, lt = F.lower(value), F.lower(term)
    return (F.when(mode == "exact", value == term)
            .when(mode == "substring", F.contains(lv, lt))
            .when(mode == "prefix", F.startswith(lv, lt))
            .when(mode == "wildcard", F.ilike(value, like_pattern(term)))
            .otherwise(F.lit(False)))


def needle(term: Column, mode: Column) -> Column:
    """What to look a term up by: its place in the value (whole, start or part) and its lower-cased text."""
    lowered = F.lower(term)
    runs = F.split(lowered, r"\*")
    longest = F.aggregate(runs, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))
    of = lambda place, text: F.struct(F.lit(place).alias("_place"), text.alias("_needle"))
    return (F.when(mode == "substring", of("part", lowered)).when(mode == "prefix", of("start", lowered))
            .when((mode == "exact") | (F.size(runs) == 1), of("whole", lowered))
            .when((F.length(runs[0]) >= START) | (runs[0] == longest), of("start", runs[0]))
            .otherwise(of("part", longest)))


def value_pieces(value: Column, place: Column, length: Column) -> Column:
    """Hashes of the distinct lower-cased pieces of a value that a needle of this place and length may equal."""
    lowered = F.lower(value)
    starts = F.sequence(F.lit(1), F.when(place == "part", F.length(lowered) - length + 1).otherwise(1))
    return (F.when(place == "whole", F.array(F.xxhash64(lowered)))
            .when(F.length(lowered) >= length, F.array_distinct(
                F.transform(starts, lambda at: F.xxhash64(F.substring(lowered, at, length))))))


def pattern_join(terms: DataFrame, entities: DataFrame, term_col: str = "term",
                 mode_col: str = "mode", value_col: str = "value",
                 keys: list[str] | None = None) -> DataFrame:
    """All (term row, entity row) pairs whose value matches the term under its mode.

    ``keys`` are extra columns present on both sides that must be equal (for
    example the entity kind and field a term applies to); apart from them
    the two inputs must not share column names.  Each term row meets each
    matching entity row exactly once.
    """
    keys = list(keys or [])
    term, mode, value = F.col(term_col), F.col(mode_col), F.col(value_col)
    pred = match_predicate(value, term, mode)

    sought = terms.select(*keys, term, mode).distinct().select("*", needle(term, mode).alias("_n")).select(
        *keys, term_col, mode_col, "_n._place", F.length("_n._needle").alias("_length"),
        F.xxhash64("_n._needle").alias("_piece"), F.lit(1).alias("_all"))
    # At most a row for each field, place and length: small whatever the number of terms.
    forms = sought.select("_all", *keys, "_place", F.when(F.col("_place") != "whole", F.col("_length"))
                          .alias("_length")).distinct()
    identified = entities.withColumn("_value_id", F.xxhash64(value_col))
    index = identified.withColumn("_all", F.lit(1)).join(F.broadcast(forms), ["_all", *keys]).select(
        *keys, "_place", "_value_id", F.explode(value_pieces(value, F.col("_place"), F.col("_length"))).alias("_piece"))
    ids = (sought.drop("_all", "_length").join(index, [*keys, "_place", "_piece"])
           .select(*keys, term_col, mode_col, "_value_id").distinct())
    return (terms.join(ids, [*keys, term_col, mode_col]).join(identified, [*keys, "_value_id"])
            .filter(pred).drop("_value_id"))
