"""Marketplace revenue, retention and delivery analytics on Spark.

The package builds a star schema of orders, order lines, persons, products,
sellers and dates from raw marketplace extracts, scores persons by recency,
frequency and spend, reports revenue, retention and delivery measures, and
checks the warehouse with data tests. Every step is a DataFrame function, so
Catalyst plans the whole chain and the work runs on the executors.
"""

from marketstar.session import build_session, shared_work_dir
from marketstar.sources.tables import RAW_TABLE_NAMES, RawTables
from marketstar.plans.star import StarSchema

__all__ = ["build_session", "shared_work_dir", "RawTables", "RAW_TABLE_NAMES", "StarSchema"]
