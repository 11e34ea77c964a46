"""Access to the raw extracts as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketstar.sources.schemas import RAW_SCHEMAS

RAW_TABLE_NAMES = tuple(RAW_SCHEMAS)


class RawTables:
    """The nine raw tables, read lazily from one folder or given as DataFrames.

    A folder holds one Parquet dataset per table, named ``<table>.parquet``.
    Nothing is read until a table is first used, and then only the columns and
    row groups a query needs reach the executors.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None,
                 spark: SparkSession | None = None, folder: str | None = None):
        self._frames = dict(frames or {})
        self._spark = spark
        self._folder = folder

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(spark=spark, folder=folder.rstrip("/"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise KeyError(name)
            self._frames[name] = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        """A copy with some tables replaced, for example by a later batch."""
        merged = RawTables(self._frames, self._spark, self._folder)
        merged._frames.update(frames)
        return merged
