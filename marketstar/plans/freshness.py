"""Freshness of the timed raw tables against an as-of time."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.sources.schemas import EVENT_COLUMNS
from marketstar.sources.tables import RawTables

_MICROS_PER_HOUR = 3_600_000_000


def source_freshness(spark: SparkSession, raw: RawTables, as_of: dt.datetime, warn_hours: int,
                     error_hours: int, event_columns: dict[str, str] = EVENT_COLUMNS) -> DataFrame:
    """Newest event per timed table, its age in whole hours and a pass/warn/error status.

    Age is rounded down and negative when the newest event lies after
    ``as_of``; a table without any event is an error. Only the event column of
    each table is scanned, and its maximum is a map-side partial aggregate.
    """
    if warn_hours > error_hours:
        raise ValueError("warn_hours must not exceed error_hours")
    # Built from text so the session time zone cannot shift a time that has no zone.
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    latest = reduce(DataFrame.unionByName, [
        raw[table].agg(F.max(F.col(column).cast("timestamp_ntz")).alias("latest_event"))
        .select(F.lit(table).alias("table_name"), "latest_event")
        for table, column in event_columns.items()])
    micros = F.timestamp_diff("MICROSECOND", F.col("latest_event"), as_of_col)
    age = F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("long")
    return latest.select(
        "table_name", "latest_event", age.alias("age_hours"),
        F.when(age.isNull(), "error").when(age <= warn_hours, "pass").when(age <= error_hours, "warn")
        .otherwise("error").alias("status"))
