"""Readers for the snapshot tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.session import table_path
from opslens.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one snapshot table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).hosts`` reads ``hosts`` on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
