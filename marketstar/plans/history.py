"""Persons over time: how they move between segments, where they lived when, and whether they buy again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.calendar import month_start, months_between_starts
from marketstar.functions.delivery import on_time_flag
from marketstar.functions.scoring import frequency_score, rfm_segment
from marketstar.operators.ranking import tile_ends
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar
from marketstar.session import shared_work_dir

MONEY = "decimal(33,2)"


def segment_migration(bought: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """For each month of the reporting period, how many persons moved from which segment to which.

    ``bought`` holds each valid purchase with its person and revenue. At every month end,
    persons are scored as the RFM fact would score them if it knew only the purchases up
    to then. ``from_segment`` is a person's segment at the month end before, null for
    persons who had not bought yet; ``to_segment`` is the one at this month's end.
    ``monetary`` sums what the persons had spent by then.

    A person's figures change only in months with a purchase, so one row per person and
    such month is kept, not one per month. The quartiles of all month ends come from shared
    passes over these rows. No month is sorted as a whole.
    """
    first_day, months = F.lit(calendar.core_start), _months(calendar)
    spark = bought.sparkSession
    path = f"{shared_work_dir(spark, 'segment-migration')}/states"
    # Month 0 holds everything before the reporting period.
    month = F.greatest(F.lit(0), 1 + months_between_starts(F.to_date("order_purchase_timestamp"), first_day))
    _states(bought.withColumn("month", month).where(F.col("month") <= months), months).write.parquet(path)
    states = spark.read.parquet(path)

    # Recency (key 0) ranks the last purchase day, from the longest ago; spend (key 1) ranks from the lowest.
    figures = F.array(F.col("last_day").cast(MONEY), F.col("monetary"))
    ranked = (states.select("customer_id", figures.alias("figures"), F.explode(F.sequence("month", "until")).alias("month"))
              .select("customer_id", "month", F.posexplode("figures"))
              .select("customer_id", (2 * F.col("month") + F.col("pos")).alias("ranking"), F.col("col").alias("value")))
    ends = tile_ends(ranked, "ranking", "value", "customer_id", tiles=4)
    entry = f"struct<value: {MONEY}, id: string>"
    bounds = spark.createDataFrame(
        [(m, *(_padded(ends.get(2 * at + key, [])) for at in (m, m - 1) for key in (0, 1))) for m in range(months + 1)],
        f"month int, recency array<{entry}>, spend array<{entry}>, recency_before array<{entry}>, "
        f"spend_before array<{entry}>")

    moves = (states.select("*", F.explode(F.sequence("month", "until")).alias("at")).where(F.col("at") > 0)
             .join(F.broadcast(bounds.withColumnRenamed("month", "at")), "at"))
    now = F.struct("frequency", "monetary", "last_day")
    moves = moves.withColumn("before", F.when(F.col("at") > F.col("month"), now).otherwise(F.col("previous")))
    scored = moves.select(
        "at", "monetary", F.col("before").isNotNull().alias("known"),
        _score("last_day", "recency").alias("r"), frequency_score(F.col("frequency")).alias("f"),
        _score("monetary", "spend").alias("m"), _score("before.last_day", "recency_before").alias("r_before"),
        frequency_score(F.col("before.frequency")).alias("f_before"),
        _score("before.monetary", "spend_before").alias("m_before"))
    segment_before = F.when(F.col("known"), rfm_segment(F.col("r_before"), F.col("f_before"), F.col("m_before")))
    return (scored.groupBy(F.add_months(first_day, F.col("at") - 1).alias("month_start_date"),
                           segment_before.alias("from_segment"),
                           rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("monetary").cast("decimal(38,2)").alias("monetary")))


def _months(calendar: Calendar) -> int:
    """Number of months in the reporting period."""
    start, end = calendar.core_start, calendar.core_end
    return (end.year - start.year) * 12 + end.month - start.month


def _states(bought: DataFrame, months: int) -> DataFrame:
    """Each person's figures after every month with a purchase, the months they hold for, and those before.

    A person has at most one row per month here, so the windows stay small however much one person buys.
    """
    monthly = (bought.groupBy("customer_id", "month")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total_revenue").alias("revenue"),
                    F.max(F.unix_date(F.to_date("order_purchase_timestamp"))).alias("day")))
    person = Window.partitionBy("customer_id").orderBy("month")
    figures = monthly.select(
        "customer_id", "month", (F.lead("month", 1, months + 1).over(person) - 1).alias("until"),
        F.sum("orders").over(person).alias("frequency"), F.sum("revenue").over(person).cast(MONEY).alias("monetary"),
        F.max("day").over(person).alias("last_day"))
    return figures.withColumn("previous", F.lag(F.struct("frequency", "monetary", "last_day")).over(person))


def _padded(ends: list[tuple]) -> list[tuple | None]:
    return (ends + [None] * 3)[:3]


def _score(value: str, ends: str) -> Column:
    """The quartile of a figure: one more than the number of tile ends that it stands after."""
    own = F.struct(F.col(value).cast(MONEY).alias("value"), F.col("customer_id").alias("id"))
    return F.lit(1) + sum((F.when(own > F.col(ends)[i], 1).otherwise(0) for i in range(3)), F.lit(0))


def customer_location_history(located_orders: DataFrame) -> DataFrame:
    """Every address a person has ordered from, with the time it was valid.

    A person's orders are taken by purchase time, then order id. Each unbroken run with the
    same zip prefix is one row; coming back to an earlier prefix starts a new one. City
    and state are those of the run's last order. ``valid_to`` is the start of the next row,
    null in the last one, which agrees with the person dimension.

    Runs are found within each day of a person and then joined across days, so one account
    with a third of all orders spreads over many tasks.
    """
    zip_code, placed = F.col("customer_zip_code_prefix"), F.col("order_purchase_timestamp")
    orders = located_orders.select("customer_id", "order_id", "order_purchase_timestamp", "customer_zip_code_prefix",
                                   "customer_city", "customer_state", F.to_date(placed).alias("day"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("order_purchase_timestamp", "order_id")
    starts = F.coalesce(F.lag(F.struct(zip_code)).over(in_day) != F.struct(zip_code), F.lit(False))
    place = F.struct("order_purchase_timestamp", "order_id")
    pieces = (orders.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_day))
              .groupBy("customer_id", "day", "run", "customer_zip_code_prefix")
              .agg(F.min(placed).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("orders"),
                   F.max_by(F.struct("customer_city", "customer_state"), place).alias("location")))

    days = pieces.groupBy("customer_id", "day").agg(
        F.min_by(F.struct(zip_code), "run").alias("opens"), F.max_by(F.struct(zip_code), "run").alias("closes"),
        F.max("run").alias("changes"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    moved = F.coalesce((F.lag("closes").over(by_day) != F.col("opens")).cast("int"), F.lit(1))
    numbered = (days.withColumn("moved", moved)
                .select("customer_id", "day", (F.sum(F.col("moved") + F.col("changes")).over(by_day) - F.col("changes"))
                        .alias("version_at_start")))

    # Each piece also tells the version before its own when the next one began.
    version = (F.col("version_at_start") + F.col("run")).cast("int")
    told = F.explode(F.array(version, version - 1)).alias("told")
    own = F.col("told") == F.col("version")
    return (pieces.join(numbered, ["customer_id", "day"]).select("*", version.alias("version"), told)
            .where(F.col("told") > 0).groupBy("customer_id", F.col("told").alias("version"))
            .agg(F.max_by(F.when(own, F.struct("customer_zip_code_prefix", "location.*")), F.when(own, F.col("last")))
                 .alias("at"),
                 F.min(F.when(own, F.col("first"))).alias("valid_from"),
                 F.min(F.when(~own, F.col("first"))).alias("valid_to"),
                 F.sum(F.when(own, F.col("orders"))).alias("order_count"))
            .select("customer_id", "version", "at.*", "valid_from", "valid_to", "order_count"))


def return_after_first_order(bought: DataFrame) -> DataFrame:
    """The share of persons who have bought again by each day after their first order, by whether that came on time.

    ``bought`` holds each valid purchase with its person and delivery dates. Persons who have not
    bought again count as long as they have been observed, up to the latest purchase of all, so
    recent customers do not lower the share (Kaplan-Meier estimate). One row for each number of
    days after which someone returns; a first order that was not delivered is a group of its own.
    """
    placed = F.col("order_purchase_timestamp")
    on_time = on_time_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    days = (bought.select("customer_id", "order_id", placed, F.to_date(placed).alias("day"), on_time.alias("on_time"))
            .groupBy("customer_id", "day")
            .agg(F.count(F.lit(1)).alias("orders"), F.min_by("on_time", F.struct(placed, "order_id")).alias("on_time")))
    # A person has at most one row for each day here, and a group in the windows further down too.
    person = Window.partitionBy("customer_id").orderBy("day")
    first = days.select("*", F.row_number().over(person).alias("number"), F.lead("day").over(person).alias("following"))
    wait = F.when(F.col("orders") > 1, 0).otherwise(F.date_diff("following", "day"))
    observed = F.date_diff(bought.agg(F.max(F.to_date(placed))).scalar(), F.col("day"))
    persons = (first.where("number = 1")
               .select(F.col("on_time").alias("is_on_time_delivery"), wait.alias("wait"), observed.alias("observed"))
               .groupBy("is_on_time_delivery", F.coalesce("wait", "observed").alias("days"))
               .agg(F.count(F.lit(1)).alias("persons"), F.count("wait").alias("returned")))
    group = Window.partitionBy("is_on_time_delivery")
    steps = persons.select("is_on_time_delivery", "days", F.sum("persons").over(group.orderBy(F.desc("days"))).alias(
        "persons_at_risk"), "returned").where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("persons_at_risk")).over(group.orderBy("days"))
    return steps.withColumn("return_rate", 1 - stayed_away)
