"""Upkeep of a stored warehouse from later batches of raw rows, equal to a full rebuild.

The raw tables and the seven marts are released together (``sources.release``), so readers
never see a batch in some marts only, and a stopped run leaves the previous state. A batch
is known by its contents: merging the same one again changes nothing.

A batch costs work in proportion to the persons it touches:

- The persons with an order that the batch adds or changes are found first. Only
  their rows of the order fact, the line fact and the person dimension are built again.
- The facts are stored by purchase month, and only months with a changed row are written.
- The RFM fact ranks all persons against each other, so it is scored anew, but from the
  stored person dimension, without reading any order.
- Product and seller dimensions are built again if the batch brings rows of theirs, and the
  line fact, which shows categories, as a whole if it brings products.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstar.plans import quality, rfm
from marketstar.plans.intermediate import purchases_among
from marketstar.plans.marts import DEFAULT_CALENDAR, Calendar
from marketstar.plans.star import StarSchema
from marketstar.session import shared_work_dir
from marketstar.sources.release import Parts, ReleasedTables
from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.tables import RawTables

#: Raw tables whose later rows replace earlier ones with the same key. Rows of the others accumulate.
REPLACED_BY = {"order_headers": "order_id", "order_customers": "customer_id", "products": "product_id",
               "sellers": "seller_id", "category_translation": "product_category_name"}

#: The key columns of each mart.
MART_KEYS = {"dim_date": ["date_key"], "dim_products": ["product_id"], "dim_sellers": ["seller_id"],
             "dim_customers": ["customer_id"], "fct_orders": ["order_id"],
             "fct_order_items": ["order_id", "order_item_id"], "fct_customer_rfm": ["customer_id"]}

#: Marts that hold rows of single persons, and the raw tables that can change all rows of a mart.
OF_PERSONS = ("dim_customers", "fct_orders", "fct_order_items")
CHANGED_BY = {"dim_products": {"products", "category_translation"}, "dim_sellers": {"sellers"},
              "fct_order_items": {"products", "category_translation"}}

#: Grouped models that the data tests read, and the raw table that each is made of.
GROUPED_FROM = {"int_order_revenue": "order_items", "stg_order_reviews": "order_reviews"}

#: Marts that are stored by purchase month.
BY_MONTH = ("fct_orders", "fct_order_items")

#: Queries that the report of all data tests is spread over.
REPORT_PARTS = 8

#: Long texts of reviews, which no mart shows.
UNREAD = ("review_comment_title", "review_comment_message")

BATCH, PART, WHOLE = "_batch", "_part", "all"
CHANGES = "model string, row_count bigint, inserted_rows bigint, changed_rows bigint"


class IncrementalWarehouse:
    """The raw tables and marts stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, marts: Iterable[str] = tuple(MART_KEYS),
                 calendar: Calendar = DEFAULT_CALENDAR):
        self.spark = spark
        self.tables = ReleasedTables(spark, root)
        self.marts = [name for name in MART_KEYS if name in set(marts)]
        self.calendar = calendar

    def mart(self, name: str) -> DataFrame:
        """A mart as of the last merged batch."""
        return self.tables.read(name)

    def raw(self, parts: Parts | None = None) -> RawTables:
        """The raw tables as of the last merged batch: everything landed, later rows in place of earlier ones."""
        parts = self.tables.parts() if parts is None else parts
        return RawTables({name: self._current(self._landed(name, parts), name, parts) for name in RAW_SCHEMAS})

    def _current(self, landed: DataFrame, name: str, parts: Parts) -> DataFrame:
        """Those of the landed rows that no later batch replaces. Within a batch each key has one row."""
        if len(parts.get(f"raw_{name}", {})) > 1:
            return _latest(landed, name)
        return landed.drop(BATCH)

    def _landed(self, name: str, parts: Parts) -> DataFrame:
        """All landed rows of a raw table with the number of their batch."""
        if f"raw_{name}" in parts:
            return self.tables.read(f"raw_{name}", parts)
        return self.spark.createDataFrame([], RAW_SCHEMAS[name]).withColumn(BATCH, F.lit(0))

    def merge(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Merge a batch of raw tables into every mart; the first batch builds them.

        Returns, for each mart, its rows after the merge, the rows whose key was not stored before
        and those whose key was stored with another value in any column; repeated rows count each
        time. If all seven marts are kept, the report of all data tests is released with them as
        ``quality_report``. Failed tests do not stop a merge.
        """
        before = self.tables.parts()
        number = len(before.get("batches", {}))

        def land(name: str, rows: DataFrame) -> str:
            return self.tables.write(f"raw_{name}", rows.withColumn(BATCH, F.lit(number)))

        # Landed first, so that the query behind a batch runs once, however often its rows are read below.
        sums = {name: Observation() for name in batch}
        folders = {name: land(name, rows.observe(sums[name], *_sums(rows))) for name, rows in batch.items()}
        batch = {name: self.spark.read.parquet(folder).drop(BATCH) for name, folder in folders.items()}
        known = _fingerprint(batch, sums)
        if known in before.get("batches", {}):
            return self._report(before, {})
        parts = {table: dict(held) for table, held in before.items()}
        parts.setdefault("batches", {})[known] = str(number)
        for name, rows in batch.items():
            single = _one_per_key(rows, name)
            parts.setdefault(f"raw_{name}", {})[str(number)] = folders[name] if single is rows else land(name, single)

        raw = self.raw(parts)
        complete = len(self.marts) == len(MART_KEYS)
        if complete:  # the tests read every table several times
            raw = raw.with_tables(**{name: self._kept(name, raw[name]) for name in REPLACED_BY
                                     if len(parts.get(f"raw_{name}", {})) > 1})
        star = StarSchema(self.spark, raw, self.calendar)
        for name, source in GROUPED_FROM.items():
            if source in batch:
                parts.pop(name, None)
            if complete and name not in parts:
                parts[name] = {WHOLE: self.tables.write(name, star.model(name))}
        if complete:
            star = star.with_models(**{name: self.tables.read(name, parts) for name in GROUPED_FROM})
        if complete and not before:
            orders = self._kept("placed", star.order_base_with_place)
            building = star.with_models(order_base=orders, located_orders=orders, purchases=purchases_among(orders))
        else:
            building = star
        touched = None
        if before and set(OF_PERSONS) & set(self.marts):
            touched = self._touched_persons(parts, batch)
            whole = {name: raw[name] for name in REPLACED_BY if complete or len(parts.get(f"raw_{name}", {})) == 1}
            theirs = StarSchema(self.spark, self._rows_of(touched, parts, whole), self.calendar)
        counts = {}
        for name in self.marts:
            whole = name not in before or CHANGED_BY.get(name, set()) & set(batch)
            if name == "fct_customer_rfm":
                persons = self.tables.read("dim_customers", parts) if "dim_customers" in parts else building.dim_customers
                rows = rfm.fct_customer_rfm(persons.where(F.col("order_count").isNotNull()))
                counts[name] = self._replace(name, rows, parts)
            elif whole:
                counts[name] = self._replace(name, building.model(name), parts)
            elif name in OF_PERSONS:
                counts[name] = self._replace(name, theirs.model(name), parts, touched)
        if complete:
            star = star.with_models(**{name: self.tables.read(name, parts) for name in self.marts})
            star = star.with_models(purchases=purchases_among(star.fct_orders))
            star = star.with_models(int_customer_orders=self._kept("persons_orders", star.int_customer_orders))
            reports = quality.quality_report_parts(star, REPORT_PARTS)
            parts["quality_report"] = {str(i): self.tables.write("quality_report", report)
                                       for i, report in enumerate(reports)}
        self.tables.release(parts)
        return self._report(parts, counts)

    def _report(self, parts: Parts, counts: Mapping[str, tuple[int | None, int]]) -> DataFrame:
        rows = []
        for name in self.marts:
            total = self.tables.read(name, parts).count()
            inserted, changed = counts.get(name, (0, 0))
            rows.append((name, total, total if inserted is None else inserted, changed))
        return self.spark.createDataFrame(rows, CHANGES)

    def _touched_persons(self, parts: Parts, batch: Mapping[str, DataFrame]) -> DataFrame:
        """The persons, now or before, of every order that the batch brings a row for."""
        orders, customers = self._landed("order_headers", parts), self._landed("order_customers", parts)
        with_orders = [name for name in ("order_headers", "order_items", "order_reviews") if name in batch]
        ids = [batch[name].select("order_id") for name in with_orders]
        keys = [batch["order_customers"].select("customer_id")] if "order_customers" in batch else []
        if ids:
            changed = reduce(DataFrame.unionByName, ids).distinct()
            keys.append(orders.join(changed, "order_id", "left_semi").select("customer_id"))
        if not keys:
            return self.spark.createDataFrame([], "customer_id string")
        persons = customers.join(reduce(DataFrame.unionByName, keys), "customer_id", "left_semi")
        return self._kept("persons", persons.select(F.col("customer_unique_id").alias("customer_id")).distinct())

    def _rows_of(self, persons: DataFrame, parts: Parts, whole: Mapping[str, DataFrame]) -> RawTables:
        """The raw rows of all orders that these persons have placed, and the whole products.

        ``whole`` holds the current rows of tables for which these lie ready. In others, only the keys that
        were theirs in any batch are brought up to date. Rows without a key are nobody's.
        """
        def current(name: str, theirs: Callable[[DataFrame], DataFrame]) -> DataFrame:
            key = REPLACED_BY[name]
            if name in whole:
                return theirs(whole[name].where(F.col(key).isNotNull()))
            landed = self._landed(name, parts)
            keys = theirs(landed).select(key).distinct()
            return theirs(self._current(landed.join(keys, key, "left_semi"), name, parts))

        located = self._kept("customers", current("order_customers", lambda rows: rows.join(
            persons, F.col("customer_unique_id") == persons["customer_id"], "left_semi")))
        placed = self._kept("orders", current("order_headers", lambda rows: rows.join(
            located, "customer_id", "left_semi")))
        found = {"order_headers": placed, "order_customers": located}
        for name in ("order_items", "order_reviews"):
            rows = self._current(self._landed(name, parts), name, parts).drop(*UNREAD)
            found[name] = self._kept(name, rows.join(placed, "order_id", "left_semi"))
        for name in ("products", "category_translation"):
            found[name] = self._current(self._landed(name, parts), name, parts)
        return RawTables(found)

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """The rows written to the shared folder, as several marts read them."""
        path = f"{shared_work_dir(self.spark, 'merge')}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _replace(self, name: str, rows: DataFrame, parts: Parts, persons: DataFrame | None = None) -> tuple[int | None, int]:
        """Put ``rows`` in place of the mart's rows of these persons, or of all its rows.

        Only parts with a difference are written. Returns the numbers of inserted and changed rows; None
        stands for all rows of a new mart.
        """
        rows = rows.withColumn(PART, _part_of(name))
        if name not in parts:
            parts[name] = self._written(name, rows)
            return None, 0
        rows = self._kept(name, rows)
        stored = self.tables.read(name, parts).withColumn(PART, _part_of(name))
        replaced = stored if persons is None else stored.join(persons, "customer_id", "left_semi")
        inserted, changed, different = _differences(replaced, rows, MART_KEYS[name])
        if different:
            def among(df: DataFrame) -> DataFrame:
                return df.where(F.col(PART).isin(different))

            merged = among(rows)
            if persons is not None:
                others = among(stored).join(persons, "customer_id", "left_anti")
                merged = merged.unionByName(others.select(rows.columns))
            kept = {part: path for part, path in parts[name].items() if part not in different}
            parts[name] = kept | self._written(name, merged)
        return inserted, changed

    def _written(self, name: str, rows: DataFrame) -> dict[str, str]:
        """The folder of each part; a mart of one part is written as it comes, without moving its rows."""
        if name in BY_MONTH:
            return self.tables.write_split(name, rows, PART)
        return {WHOLE: self.tables.write(name, rows.drop(PART))}


def _one_per_key(rows: DataFrame, name: str) -> DataFrame:
    """The rows of a batch, one for each key where later rows replace earlier ones.

    Whole rows are grouped only if two of them share the hash of their key.
    """
    if name not in REPLACED_BY:
        return rows
    hashes = rows.groupBy(F.xxhash64(REPLACED_BY[name])).agg(F.count(F.lit(1)).alias("rows"))
    if hashes.where("rows > 1").isEmpty():
        return rows
    return _latest(rows.withColumn(BATCH, F.lit(0)), name)


def _latest(landed: DataFrame, name: str) -> DataFrame:
    """The rows of the last batch that brought each key; all rows of tables that accumulate."""
    columns = [c for c in landed.columns if c != BATCH]
    if name not in REPLACED_BY:
        return landed.select(columns)
    last = F.max_by(F.struct(*columns), F.col(BATCH)).alias("row")
    return landed.groupBy(F.col(REPLACED_BY[name]).alias("_key")).agg(last).select("row.*")


def _part_of(name: str) -> Column:
    """Facts of orders are stored by purchase month, other marts in one part."""
    if name in BY_MONTH:
        return F.coalesce(F.date_format("order_date_key", "yyyy-MM"), F.lit("undated"))
    return F.lit(WHOLE)


def _differences(before: DataFrame, after: DataFrame, key: list[str]) -> tuple[int, int, list[str]]:
    """Inserted rows, changed rows, and the parts that hold any difference."""
    columns = [c for c in after.columns if c not in key]

    def by_key(df: DataFrame, side: str) -> DataFrame:
        # Rows that share a key are copies, so any of them stands for all.
        return df.groupBy(*key).agg(F.min(F.struct(*columns)).alias(side), F.count(F.lit(1)).alias(f"{side}_rows"))

    both = by_key(after, "new").join(by_key(before, "old"), key, "full")
    same = F.col("new").eqNullSafe(F.col("old"))
    count = F.coalesce("new_rows", F.lit(0))
    found = (both.where(~same | ~F.col("new_rows").eqNullSafe(F.col("old_rows")))
             .groupBy(F.col(f"new.{PART}").alias("to"), F.col(f"old.{PART}").alias("from"))
             .agg(F.sum(F.when(F.col("old").isNull(), count).otherwise(0)).alias("inserted"),
                  F.sum(F.when(F.col("old").isNotNull() & ~same, count).otherwise(0)).alias("changed")).collect())
    different = {part for row in found for part in (row["to"], row["from"]) if part is not None}
    return sum(row.inserted for row in found), sum(row.changed for row in found), sorted(different)


SUMS = ("number", "sum0", "sum1")


def _sums(rows: DataFrame) -> list[Column]:
    """The number of rows and the sums of two hashes of them, whatever their order.

    They are observed in the tasks that write the rows, where Spark counts each partition once.
    """
    hashes = (F.xxhash64(F.lit(salt), *sorted(rows.columns)).cast("decimal(38,0)") for salt in (0, 1))
    return [column.alias(name) for name, column in zip(SUMS, (F.count(F.lit(1)), *map(F.sum, hashes)))]


def _fingerprint(batch: Mapping[str, DataFrame], sums: Mapping[str, Observation]) -> str:
    """Digest of the rows of a batch, from what was observed of each table (``_sums``)."""
    digest = hashlib.sha256()
    for name in sorted(batch):
        found = sums[name].get
        digest.update(f"{name} {sorted(batch[name].columns)} {tuple(found[x] for x in SUMS)}\n".encode())
    return digest.hexdigest()
