"""Even ranges of a key, so that ordered work can run in many tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(table: DataFrame, key: str, parts: int) -> list[int]:
    """Ascending upper bounds that cut an integer key into about this many even ranges.

    A row belongs to the range numbered by how many bounds lie below its key,
    so equal keys stay together.
    """
    if parts < 2:
        return []
    shares = [part / parts for part in range(1, parts)]
    found = table.agg(F.percentile_approx(key, shares, 10 * parts)).first()[0]
    return sorted(set(found or []))


def range_number(key: str, bounds: list[int]) -> Column:
    """The range that a non-null integer key belongs to."""
    if not bounds:
        return F.lit(0)

    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "left").astype(np.int32))
    return number(key)
