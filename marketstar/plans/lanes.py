"""Where deliveries run late: distance, freight and delivery time from seller state to customer state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.calendar import day_difference
from marketstar.functions.delivery import on_time_flag
from marketstar.functions.numeric import ratio

EARTH_RADIUS_KM = 6371.0


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """The mean latitude and longitude of each zip prefix over its distinct points."""
    point = [F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"),
             F.col("geolocation_lng").alias("lng")]
    return (geolocation.select(*point).where("zip IS NOT NULL").distinct()
            .groupBy("zip").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance over the surface of a sphere (haversine), exact for near points too."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    part = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lng, other_lng)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def delivery_lanes(stg_order_items: DataFrame, located_orders: DataFrame, stg_sellers: DataFrame,
                   geolocation: DataFrame) -> DataFrame:
    """For each pair of seller and customer state: lines, distance, freight, delivery days and late lines.

    A missing seller, or a missing state, is a lane of its own. ``late_handover_lines`` are late lines that
    the seller gave to the carrier after the line's shipping limit. Means are null without values.

    Lines are first summed for each pair of zip prefixes, so a distance is computed once for a pair, not
    for every line. A pair with an unknown prefix has no distance and is left out of that mean only.
    """
    delivered = F.col("order_delivered_customer_date")
    orders = located_orders.select(
        "order_id", "customer_state", "customer_zip_code_prefix", "order_delivered_carrier_date",
        day_difference(delivered, F.col("order_purchase_timestamp")).alias("days"),
        F.coalesce(~on_time_flag(delivered, F.col("order_estimated_delivery_date")), F.lit(False)).alias("late"))
    sellers = stg_sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    late_handover = F.col("late") & (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))
    lane = ["seller_state", "customer_state"]
    pairs = (stg_order_items.select("order_id", "seller_id", "shipping_limit_date", "freight_value")
             .join(orders, "order_id").join(sellers, "seller_id", "left")
             .groupBy(*lane, "seller_zip_code_prefix", "customer_zip_code_prefix")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"),
                  F.sum("days").alias("days"), F.count("days").alias("delivered"), F.count_if("late").alias("late"),
                  F.count_if(late_handover).alias("late_handover")))

    centres = zip_centres(geolocation)
    for side in ("seller", "customer"):
        known = centres.select(*(F.col(name).alias(f"{side}_{name}") for name in centres.columns))
        pairs = pairs.join(known, F.col(f"{side}_zip_code_prefix") == F.col(f"{side}_zip"), "left")
    distance = great_circle_km(*(F.col(f"{side}_{name}") for side in ("seller", "customer") for name in ("lat", "lng")))
    return (pairs.withColumn("distance", distance).groupBy(*lane)
            .agg(F.sum("lines").alias("lines"),
                 ratio(F.sum(F.col("distance") * F.col("lines")),
                       F.sum(F.when(F.col("distance").isNotNull(), F.col("lines")))).alias("avg_distance_km"),
                 ratio(F.sum("freight"), F.sum("lines")).alias("avg_freight"),
                 ratio(F.sum("days"), F.sum("delivered")).alias("avg_delivery_days"),
                 F.sum("late").alias("late_lines"), F.sum("late_handover").alias("late_handover_lines")))
