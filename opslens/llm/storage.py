"""Intermediate tables in the folder that the cluster shares, and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.session import fresh_path

BROADCAST_ROWS = 2_000_000


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back, so that later steps and retries never recompute it."""
    path = fresh_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def sent_if_short(table: DataFrame) -> DataFrame:
    """Have a stored list of ids go to the other side of a join while it is short (some 50 MB).

    A longer list is joined by shuffling both sides.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
