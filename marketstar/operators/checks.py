"""Generic data tests. Each returns the offending rows or a count per rule.

Keys are counted with ordinary aggregates, which combine map-side, so a
value that repeats a billion times costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many of the model's rows hold null there."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(model).alias("model_name"), "column_name", "null_rows")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def repeated_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples held by more than one row; nulls group like any value."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def key_digest(*columns: str) -> list[Column]:
    """128 bits that stand for a key, as two numbers, ``_key0`` and ``_key1``; nulls count as values.

    Counting and comparing keys needs only their equality, and ids of 32 letters make up most of a shuffle.
    """
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(salt), *parts).alias(f"_key{salt}") for salt in (0, 1)]


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """As ``orphan_keys``, but without the values: only the child rows of each that has no parent."""
    values = (child.where(F.col(column).isNotNull()).groupBy(*key_digest(column))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.where(F.col(parent_column).isNotNull()).select(*key_digest(parent_column))
    return values.join(parents, ["_key0", "_key1"], "left_anti").select("child_rows")


def repeated_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``_key0`` of every key held by more than one row, and of few others that share it by chance."""
    rows = df.where(F.col(columns[0]).isNotNull()) if len(columns) == 1 else df
    return (rows.groupBy(key_digest(*columns)[0]).agg(F.count(F.lit(1)).alias("_rows"))
            .where("_rows > 1").select("_key0"))


def orphan_hashes(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``_key0`` of every non-null child value that no parent row has."""
    values = child.where(F.col(column).isNotNull()).select(*key_digest(column)).distinct()
    parents = parent.where(F.col(parent_column).isNotNull()).select(*key_digest(parent_column))
    return values.join(parents, ["_key0", "_key1"], "left_anti").select("_key0")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no equal parent value, with the child rows holding each.

    The child is aggregated to distinct values before the anti join, so the
    join sees each value once however skewed the child is.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return values.join(parents, column, "left_anti")


def values_outside(df: DataFrame, column: str, accepted: Iterable) -> DataFrame:
    """Non-null values outside the accepted domain, with their number of rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")))


def outside_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose value lies outside the inclusive range; null passes."""
    value = F.col(column)
    return df.where(value.isNotNull() & ((value < F.lit(low)) | (value > F.lit(high))))


def violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which a row-level assertion fails."""
    return df.where(condition)
