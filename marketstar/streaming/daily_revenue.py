"""Revenue per purchase day, kept current while order lines arrive as a stream.

Order lines stream in from files; each line takes the purchase day of its
order from the order table (a stream-static join, lines without an order are
left out) and is added to its day's running totals. The totals live in
Spark's state store under the query's checkpoint, together with the stream's
progress, so a stopped query resumes where it left off. No watermark is set:
a line that arrives after lines of later days still counts in its own day.
The state holds one row per purchase day, so it grows with the calendar, not
with the number of lines.

Every micro-batch publishes the complete result as the output table's next
version, so readers always find a whole one. If a batch is replayed after a
failure it publishes the same rows again, so no line is lost or counted twice.

The order side is static. ``run_daily_revenue`` keeps a two-column
projection of it (order id, purchase day), hash-partitioned by order id and
persisted for the life of the query, so each micro-batch shuffles only its
own lines instead of rescanning and reshuffling every order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketstar.sources.stored import publish_table, read_table
from marketstar.sources.schemas import RAW_SCHEMAS


def purchase_days(orders: DataFrame) -> DataFrame:
    """Order id and calendar day of purchase."""
    return orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))


def daily_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase day: revenue (price plus freight) and number of lines.

    ``orders`` may be the order table or its ``purchase_days`` projection.
    """
    days = orders if set(orders.columns) == {"order_id", "purchase_date"} else purchase_days(orders)
    return (lines.join(days, "order_id")
            .groupBy("purchase_date")
            .agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def start_daily_revenue(spark: SparkSession, lines_path: str, orders: DataFrame, table_path: str,
                        checkpoint_path: str, files_per_trigger: int = 1, available_now: bool = True,
                        schema: StructType = RAW_SCHEMAS["order_items"]) -> StreamingQuery:
    """Start the streaming query; with ``available_now`` it stops once every present file is consumed."""
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(lines_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, table_path)

    writer = (daily_revenue(lines, orders).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def run_daily_revenue(spark: SparkSession, lines_path: str, orders: DataFrame, table_path: str,
                      checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Consume every line file present now (resuming from the checkpoint) and return the stored table."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    days = purchase_days(orders).repartition(partitions, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        query = start_daily_revenue(spark, lines_path, days, table_path, checkpoint_path, files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    finally:
        days.unpersist()
    return read_table(spark, table_path)
