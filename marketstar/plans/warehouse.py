"""Full warehouse build: every model in dependency order, marts stored, then all data tests.

Views (staging and intermediate models) are registered as temporary views so
SQL users can query them; the seven dimension and fact tables are written as
Parquet by full rebuild. Each rebuild is a new version of its table, and the
last complete one stays readable when a run stops midway (``sources.stored``).
Writing the same input twice gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans import marts, quality
from marketstar.plans.star import MODEL_ORDER, StarSchema
from marketstar.session import shared_work_dir
from marketstar.sources.stored import publish_table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by SQL under its name without storing it."""
    df.createOrReplaceTempView(name)
    return df


# Grouped models that marts, data tests and row counts read; a build stores them once.
GROUPED_MODELS = ("int_order_revenue", "stg_order_reviews")


def build_marts(star: StarSchema, target_dir: str) -> StarSchema:
    """Publish the views, store the seven marts under ``target_dir`` and return the stored star.

    The orders are joined to their person, revenue and review once, and all marts of persons,
    orders and lines read the result; one grouping of it gives all that is kept of persons. It is
    persisted (memory, spilling to disk) for the length of the build; a lost executor only recomputes
    its blocks from lineage. Grouped models are stored in the shared work folder, where the data
    tests find them too.
    """
    target, work = target_dir.rstrip("/"), shared_work_dir(star.spark, "models")
    kept = star.with_models(**{name: publish_table(star.model(name), f"{work}/{name}") for name in GROUPED_MODELS})
    orders = kept.order_base_with_place.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        persons = marts.models_of_persons(publish_table(marts.persons_among(orders), f"{work}/persons"))
        building = kept.with_models(order_base=orders, located_orders=orders, **persons)
        kept = kept.with_models(int_customer_orders=persons["int_customer_orders"])
        for name, kind in MODEL_ORDER:
            if kind == "view":
                publish_view(kept.model(name), name)
                continue
            stored = publish_table(building.model(name), f"{target}/{name}")
            if name == "fct_orders":
                first = stored.where("customer_order_type = 'New'").select("order_id").distinct()
                building = building.with_models(first_orders=first)
    finally:
        orders.unpersist()
    return kept.with_stored_marts(target)


def model_row_counts(stored: StarSchema) -> DataFrame:
    """One row per model: name, materialization and row count."""
    return reduce(DataFrame.unionByName, [
        stored.model(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("model"), F.lit(kind).alias("materialization"), "row_count")
        for name, kind in MODEL_ORDER])


def warehouse_build(star: StarSchema, target_dir: str) -> DataFrame:
    """Build and store the warehouse, run every data test, and report each model's row count.

    The test report is stored beside the marts as ``quality_report``; test
    failures never change a model's rows.
    """
    stored = build_marts(star, target_dir)
    publish_table(quality.quality_report(stored), f"{target_dir.rstrip('/')}/quality_report")
    return model_row_counts(stored)
