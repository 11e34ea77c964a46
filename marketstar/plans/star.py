"""The star schema over one set of raw tables.

Each model is built on first use from the models it depends on, so a query
that needs only the order fact never plans the RFM scores. Python calls give
the dependency order; Catalyst plans each query that reads the models.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketstar.plans import intermediate, marts, rfm, staging
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar
from marketstar.sources.stored import read_table
from marketstar.sources.tables import RawTables

# The sixteen models in dependency order, with how the warehouse keeps them.
MODEL_ORDER = (
    ("stg_customers", "view"), ("stg_orders", "view"), ("stg_order_items", "view"),
    ("stg_order_payments", "view"), ("stg_order_reviews", "view"), ("stg_products", "view"),
    ("stg_sellers", "view"), ("int_order_revenue", "view"), ("int_customer_orders", "view"),
    ("dim_date", "table"), ("dim_customers", "table"), ("dim_products", "table"),
    ("dim_sellers", "table"), ("fct_orders", "table"), ("fct_order_items", "table"),
    ("fct_customer_rfm", "table"),
)


class StarSchema:
    """Lazily built staging, intermediate and mart models of one marketplace."""

    def __init__(self, spark: SparkSession, raw: RawTables, calendar: Calendar = DEFAULT_CALENDAR):
        self.spark = spark
        self.raw = raw
        self.calendar = calendar
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR):
        """Models over the raw Parquet tables of ``folder``."""
        return cls(spark, RawTables.from_parquet(spark, folder), calendar)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_stored_marts(self, folder: str) -> "StarSchema":
        """A copy whose dimension and fact models are read from tables stored under ``folder``.

        Staging and intermediate models stay views over the raw tables. Tests
        and reports over stored marts plan shallow scans instead of rebuilding
        the marts.
        """
        return self.with_models(**{name: read_table(self.spark, f"{folder.rstrip('/')}/{name}")
                                   for name, kind in MODEL_ORDER if kind == "table"})

    def with_models(self, **models: DataFrame) -> "StarSchema":
        """A copy that takes these models as given, also for building the others."""
        other = type(self)(self.spark, self.raw, self.calendar)
        other._given = self._given | models
        other.__dict__.update(other._given)
        return other

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["order_customers"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["order_headers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"], self.raw["category_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    # intermediate
    @cached_property
    def int_order_revenue(self) -> DataFrame:
        return intermediate.int_order_revenue(self.stg_order_items)

    @cached_property
    def located_orders(self) -> DataFrame:
        """Orders of any status with the person and place on their customer row."""
        return marts.orders_with_person(self.stg_orders, self.stg_customers)

    @cached_property
    def purchases(self) -> DataFrame:
        return intermediate.purchases(self.stg_orders, self.stg_customers, self.int_order_revenue)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return intermediate.int_customer_orders(self.purchases)

    # marts
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.located_orders, self.int_customer_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def order_base(self) -> DataFrame:
        """Order fact without sequence and type (no per-person ranking needed)."""
        return marts.order_base(self.stg_orders, self.stg_customers, self.int_order_revenue,
                                self.stg_order_reviews)

    @cached_property
    def order_base_with_place(self) -> DataFrame:
        """As ``order_base``, with all that the person dimension reads of an order."""
        return marts.order_base(self.stg_orders, self.stg_customers, self.int_order_revenue, self.stg_order_reviews,
                                also=("customer_city", "customer_zip_code_prefix"))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Line fact without the order type (no look at a person's other orders needed)."""
        return marts.order_lines(self.stg_order_items, self.order_base, self.stg_products)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        """Line fact without order type and category (products are not read)."""
        return marts.order_lines(self.stg_order_items, self.order_base)

    @cached_property
    def first_orders(self) -> DataFrame:
        return marts.first_orders(self.located_orders)

    @cached_property
    def typed_orders(self) -> DataFrame:
        """Order fact with the order type but without the sequence."""
        return marts.with_order_type(self.order_base, self.first_orders)

    @cached_property
    def fct_orders_wide(self) -> DataFrame:
        return marts.fct_orders_wide(self.order_base, self.located_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.fct_orders_wide)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.typed_orders, self.stg_products)

    @cached_property
    def fct_customer_rfm(self) -> DataFrame:
        return rfm.fct_customer_rfm(self.int_customer_orders)
