"""Landing raw extracts into typed tables, and the category seed lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import checks
from marketstar.sources.csv import LoadRejected, _clean_names, _reader, load_csv_by_name
from marketstar.sources.release import ReleasedTables
from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.stored import publish_table


#: Tables whose values can hold line breaks. Only their files are parsed in one task each; others are split.
MULTI_LINE_TABLES = frozenset({"order_reviews"})


def raw_landing(spark: SparkSession, manifest: Mapping[str, str], target_dir: str,
                schemas: Mapping = RAW_SCHEMAS, multi_line_tables: frozenset[str] = MULTI_LINE_TABLES) -> DataFrame:
    """Land each manifest entry's CSV into its declared schema and report row counts.

    Each table is checked whole before it is written, so a bad value aborts
    that table's load and keeps nothing of it. A load is the table's next
    version (``sources.stored``), so readers find the earlier one until it is
    complete, and a second run gives identical tables. The counts are read back
    from the stored tables.
    """
    target = target_dir.rstrip("/")
    landed = []
    for table, path in manifest.items():
        name = table.lower()
        typed = load_csv_by_name(spark, path, schemas[name], name in multi_line_tables)
        landed.append(publish_table(typed, f"{target}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, landed)


def land_release(spark: SparkSession, manifest: Mapping[str, str], target_dir: str, schemas: Mapping = RAW_SCHEMAS,
                 multi_line_tables: frozenset[str] = MULTI_LINE_TABLES) -> dict[str, str]:
    """Land all files of a delivery as one release, or none of them.

    Every file is loaded as ``raw_landing`` loads it. Only when all have been written does one
    release put them in place of the previous tables, so readers never find a mix, and a run
    that stops at any table leaves the previous release. Returns what was wrong with each file that
    did not load; if that is nothing, the delivery is released. Read it with ``ReleasedTables``.
    """
    tables = ReleasedTables(spark, target_dir)
    written, failed = {}, {}
    for table, path in manifest.items():
        name = table.lower()
        try:
            typed = load_csv_by_name(spark, path, schemas[name], name in multi_line_tables)
        except LoadRejected as reason:
            failed[name] = str(reason)
            continue
        if not failed:  # the others are still checked, so that one report names every bad file
            written[name] = {"all": tables.write(name, typed)}
    if not failed:
        tables.release(written)
    return failed


class SeedCheckFailed(ValueError):
    """The seed lookup has a null or repeated value in a column that must be a key."""


def seed_checks(lookup: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """One row per key column and test (not_null, unique) with its failures and status."""
    rows = []
    for col in key_columns:
        nulls = lookup.agg(F.count_if(F.col(col).isNull()).alias("failures"))
        repeats = checks.repeated_values(lookup, col).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(nulls.select(F.lit(col).alias("column_name"), F.lit("not_null").alias("test_name"), "failures"))
        rows.append(repeats.select(F.lit(col).alias("column_name"), F.lit("unique").alias("test_name"), "failures"))
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def load_seed_lookup(spark: SparkSession, path: str, key_columns: Sequence[str] | None = None,
                     fail_on_violation: bool = True) -> DataFrame:
    """Load a two-column text lookup from CSV whose file may start with a byte-order mark.

    Both columns must be filled and unique; a violation raises
    ``SeedCheckFailed`` naming the failed checks (or only shows in
    ``seed_checks`` when ``fail_on_violation`` is false).
    """
    lookup = _clean_names(_reader(spark).csv(path))
    keys = list(key_columns or lookup.columns)
    if fail_on_violation:
        failed = [f"{r.test_name}({r.column_name}): {r.failures}" for r in
                  seed_checks(lookup, keys).where("status = 'fail'").collect()]
        if failed:
            raise SeedCheckFailed("; ".join(failed))
    return lookup
