"""Delivery timing flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_time_flag(delivered: Column, estimated: Column) -> Column:
    """Null when undelivered; true when delivered at or before the estimate.

    Timestamps are compared, so an afternoon delivery against a midnight
    estimate of the same day is late. A delivery without an estimate is late.
    """
    return (F.when(delivered.isNull(), F.lit(None).cast("boolean"))
            .when(estimated.isNotNull() & (delivered <= estimated), F.lit(True))
            .otherwise(F.lit(False)))
