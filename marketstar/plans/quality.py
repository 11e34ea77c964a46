"""The warehouse's declared data tests and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators import checks
from marketstar.plans.star import StarSchema
from marketstar.session import shared_work_dir
from marketstar.sources.stored import publish_table

# Accepted order statuses and payment types.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created",
                  "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
CUSTOMER_ORDER_TYPES = ("New", "Returning")
SEGMENT_NAMES = ("Champions", "Needs Attention", "High-Value New", "New / Promising", "At Risk (High Value)",
                 "At Risk", "Lost / Low Value")

# Columns that must never be null, per staged model.
STAGING_NOT_NULL = (
    ("stg_customers", ("customer_order_id", "customer_id", "customer_state")),
    ("stg_orders", ("order_id", "customer_order_id", "order_status", "order_purchase_timestamp")),
    ("stg_order_items", ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")),
    ("stg_order_payments", ("order_id", "payment_type", "payment_value")),
    ("stg_order_reviews", ("order_id", "review_score", "review_count")),
    ("stg_products", ("product_id", "category_name")),
    ("stg_sellers", ("seller_id", "seller_state")),
)

# Columns that must never be null, per intermediate and mart model, and in the lookup.
OTHER_NOT_NULL = (
    ("category_translation", ("product_category_name", "product_category_name_english")),
    ("int_order_revenue", ("order_id", "order_total_revenue")),
    ("int_customer_orders", ("customer_id", "order_count", "total_revenue")),
    ("dim_date", ("date_key", "is_core_analysis_period")),
    ("dim_customers", ("customer_id", "customer_state")),
    ("dim_products", ("product_id", "category_name")),
    ("dim_sellers", ("seller_id",)),
    ("fct_orders", ("order_id", "customer_id", "order_status", "customer_order_sequence", "customer_order_type")),
    ("fct_order_items", ("order_id", "item_total_revenue", "category_name")),
    ("fct_customer_rfm", ("customer_id", "recency_score", "frequency_score", "monetary_score", "customer_segment")),
)

# Single-column keys of the staged models.
STAGING_KEYS = (("stg_customers", "customer_order_id"), ("stg_orders", "order_id"),
                ("stg_order_reviews", "order_id"), ("stg_products", "product_id"), ("stg_sellers", "seller_id"))

# Single-column keys of the lookup, the intermediate models and the marts.
OTHER_KEYS = (("category_translation", "product_category_name"),
              ("category_translation", "product_category_name_english"),
              ("int_order_revenue", "order_id"), ("int_customer_orders", "customer_id"),
              ("dim_date", "date_key"), ("dim_customers", "customer_id"), ("dim_products", "product_id"),
              ("dim_sellers", "seller_id"), ("fct_orders", "order_id"), ("fct_customer_rfm", "customer_id"))

# Composite keys: (model, first key column, second key column).
COMPOSITE_KEYS = (("stg_order_items", "order_id", "order_item_id"),
                  ("stg_order_payments", "order_id", "payment_sequential"),
                  ("fct_order_items", "order_id", "order_item_id"))

# Relationships: (child model, child column, parent model, parent column).
STAGING_RELATIONSHIPS = (("stg_orders", "customer_order_id", "stg_customers", "customer_order_id"),
                         ("stg_order_items", "order_id", "stg_orders", "order_id"),
                         ("stg_order_items", "product_id", "stg_products", "product_id"),
                         ("stg_order_items", "seller_id", "stg_sellers", "seller_id"))
MART_RELATIONSHIPS = (("fct_orders", "customer_id", "dim_customers", "customer_id"),
                      ("fct_customer_rfm", "customer_id", "dim_customers", "customer_id"))

# Accepted-value domains: (model, column, values).
ACCEPTED_STAGING = (("stg_orders", "order_status", ORDER_STATUSES),
                    ("stg_order_payments", "payment_type", PAYMENT_TYPES))
ACCEPTED_MARTS = (("fct_orders", "customer_order_type", CUSTOMER_ORDER_TYPES),
                  ("fct_customer_rfm", "recency_score", (1, 2, 3, 4)),
                  ("fct_customer_rfm", "frequency_score", (1, 2, 3, 4)),
                  ("fct_customer_rfm", "monetary_score", (1, 2, 3, 4)),
                  ("fct_customer_rfm", "customer_segment", SEGMENT_NAMES))


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union many frames pairwise in a balanced tree, so each plan is analysed O(log n) times."""
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def _model(star: StarSchema, name: str) -> DataFrame:
    if name == "category_translation":
        return star.raw["category_translation"]
    return star.model(name)


def check_not_null(star: StarSchema) -> DataFrame:
    """Null rows for every declared not-null column of the staged models, with pass flags."""
    counts = _union([checks.null_counts(star.model(m), m, cols) for m, cols in STAGING_NOT_NULL])
    return counts.withColumn("passed", F.col("null_rows") == 0)


def check_unique_keys(star: StarSchema) -> DataFrame:
    """Repeated non-null values of each staged model's single-column key."""
    return _union([checks.repeated_values(star.model(m), c).select(
        F.lit(m).alias("model_name"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("key_value"), "occurrences") for m, c in STAGING_KEYS])


def check_composite_keys(star: StarSchema) -> DataFrame:
    """Repeated (order, line) and (order, payment) pairs in staged lines, payments and the item fact.

    The item fact's keys are read from the line fact without the order type,
    which has exactly the same rows.
    """
    sources = {"fct_order_items": star.revenue_lines}
    return _union([checks.repeated_combinations(sources[m] if m in sources else star.model(m), [a, b]).select(
        F.lit(m).alias("model_name"), F.col(a).alias("order_id"),
        F.col(b).cast("int").alias("sequence_number"), "occurrences") for m, a, b in COMPOSITE_KEYS])


def check_relationships(star: StarSchema) -> DataFrame:
    """Staged child keys with no parent row, with the number of child rows holding each."""
    return _union([checks.orphan_keys(star.model(child), col, star.model(parent), pcol).select(
        F.lit(f"{child}.{col}").alias("rule"), F.col(col).cast("string").alias("key_value"), "child_rows")
        for child, col, parent, pcol in STAGING_RELATIONSHIPS])


def check_accepted_values(star: StarSchema) -> DataFrame:
    """Order statuses and payment types outside their domains, with their row counts."""
    return _union([checks.values_outside(star.model(m), c, values).select(
        F.lit(m).alias("model_name"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("bad_value"), "rows") for m, c, values in ACCEPTED_STAGING])


def check_review_score_range(star: StarSchema) -> DataFrame:
    """Reviewed orders whose mean score lies outside 1 to 5."""
    return checks.outside_range(star.stg_order_reviews, "review_score", 1, 5).select("order_id", "review_score")


def check_delivery_after_purchase(star: StarSchema) -> DataFrame:
    """Orders delivered strictly before they were purchased."""
    return checks.violations(
        star.order_base, F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")
    ).select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")


def check_no_negative_revenue(star: StarSchema) -> DataFrame:
    """Order facts whose total revenue is below zero."""
    return checks.violations(star.order_base, F.col("order_total_revenue") < 0).select(
        "order_id", "order_total_revenue")


def check_revenue_reconciles(star: StarSchema, tolerance: float = 0.05, orders: DataFrame | None = None,
                             items: DataFrame | None = None) -> DataFrame:
    """Both revenue totals when order grain and line grain differ by more than the tolerance.

    A side without rows has a null total, so the comparison is unknown and
    no row is returned, as in the warehouse's own test. By default the order
    and line facts are read without their sequence columns, which the sums
    do not need.
    """
    orders = star.order_base if orders is None else orders
    items = star.revenue_lines if items is None else items
    order_total = orders.agg(F.round(F.sum("order_total_revenue"), 2).alias("order_grain_total"))
    item_total = items.agg(F.round(F.sum("item_total_revenue"), 2)).scalar()
    both = order_total.select("order_grain_total", item_total.alias("item_grain_total"))
    gap = F.abs(F.col("order_grain_total") - F.col("item_grain_total"))
    return both.where(gap > F.lit(tolerance).cast("decimal(3,2)"))


def check_rfm_reconciles(star: StarSchema) -> DataFrame:
    """Both counts when the RFM fact does not have exactly one row per person with valid purchases."""
    expected = star.int_customer_orders.agg(F.count(F.lit(1)).alias("expected_count"))
    actual = star.fct_customer_rfm.agg(F.count(F.lit(1))).scalar()
    both = expected.select("expected_count", actual.alias("actual_count"))
    return both.where(F.col("expected_count") != F.col("actual_count"))


def _failures(kind: str, model: str, column: str, failing: DataFrame, count_col: str | None = None) -> DataFrame:
    total = f"sum({count_col})" if count_col else "count(1)"
    return failing.selectExpr(
        f"'{model}' AS model_name", f"'{kind}' AS test_name", f"'{column}' AS column_name",
        f"CAST(coalesce({total}, 0) AS BIGINT) AS failures")


def _in_list(values) -> str:
    return ", ".join(repr(v) if isinstance(v, str) else str(v) for v in values)


def _row_rules() -> dict[str, list[tuple[str, str, str]]]:
    """Row-level rules per model as (test name, column, SQL predicate of a failing row)."""
    rules: dict[str, list] = {}
    for model, cols in STAGING_NOT_NULL + OTHER_NOT_NULL:
        rules.setdefault(model, []).extend(("not_null", c, f"{c} IS NULL") for c in cols)
    for model, col, values in ACCEPTED_STAGING + ACCEPTED_MARTS:
        rules.setdefault(model, []).append(
            ("accepted_values", col, f"{col} IS NOT NULL AND {col} NOT IN ({_in_list(values)})"))
    rules["stg_order_reviews"].append(
        ("accepted_range", "review_score", "review_score IS NOT NULL AND (review_score < 1 OR review_score > 5)"))
    rules["fct_orders"].append(("delivery_after_purchase", "order_delivered_customer_date",
                                "order_delivered_customer_date < order_purchase_timestamp"))
    rules["fct_orders"].append(("no_negative_revenue", "order_total_revenue", "order_total_revenue < 0"))
    return rules


def _row_rule_counts(df: DataFrame, model: str, rules, key: list[str] | None = None) -> DataFrame:
    """All row-level rules of one model, and optionally its key rule, from one aggregate.

    With a key, rows are first grouped by the digest of the key (the row-rule
    counts combine map-side), and the second level counts the non-null keys held
    by more than one row; a model's rules then cost one short shuffle in all.
    """
    names = [f"r{i}" for i in range(len(rules))]
    cells = [f"'{test}', '{col}', {name}" for name, (test, col, _) in zip(names, rules)]
    if key:
        missing = F.col(key[0]).isNull() if len(key) == 1 else F.lit(False)
        per_key = df.groupBy(*checks.key_digest(*key), missing.alias("_missing")).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.expr(f"count_if({cond})").alias(n) for n, (_, _, cond) in zip(names, rules)])
        counts = per_key.selectExpr(*[f"sum({n}) AS {n}" for n in names],
                                    "count_if(_rows > 1 AND NOT _missing) AS _key")
        kind = "unique" if len(key) == 1 else "unique_combination"
        cells.append(f"'{kind}', '{', '.join(key)}', _key")
    else:
        counts = df.selectExpr(*[f"count_if({cond}) AS {n}" for n, (_, _, cond) in zip(names, rules)])
    return counts.selectExpr(
        f"'{model}' AS model_name",
        f"stack({len(cells)}, {', '.join(cells)}) AS (test_name, column_name, failures)").selectExpr(
        "model_name", "test_name", "column_name", "CAST(coalesce(failures, 0) AS BIGINT) AS failures")


def quality_report(star: StarSchema) -> DataFrame:
    """Every declared data test of the warehouse, one row per rule with failures and status.

    ``failures`` counts offending rows, or offending key values for
    uniqueness tests (a repeated key counts once). The rule set covers not-null
    columns, single and composite keys, relationships, accepted values, the
    review score range and the four table-level assertions. All row-level
    rules of a model come from one pass over it; each key rule is one
    aggregation.
    """
    return quality_report_parts(star, 1)[0]


def quality_report_parts(star: StarSchema, number: int) -> list[DataFrame]:
    """The rows of ``quality_report`` in so many tables; smaller plans need less memory on the driver."""
    keys: dict[str, list[list[str]]] = {}
    for model, col in STAGING_KEYS + OTHER_KEYS:
        keys.setdefault(model, []).append([col])
    for model, a, b in COMPOSITE_KEYS:
        keys.setdefault(model, []).append([a, b])
    parts: list[DataFrame] = []
    for model, rules in _row_rules().items():
        model_keys = keys.pop(model, [])
        parts.append(_row_rule_counts(_model(star, model), model, rules, model_keys[0] if model_keys else None))
        for extra in model_keys[1:]:
            parts.append(_row_rule_counts(_model(star, model), model, [], extra))
    for model, model_keys in keys.items():
        for key in model_keys:
            parts.append(_row_rule_counts(_model(star, model), model, [], key))
    for child, col, parent, pcol in STAGING_RELATIONSHIPS + MART_RELATIONSHIPS:
        parts.append(_failures("relationship", child, col,
                               checks.orphan_rows(star.model(child), col, star.model(parent), pcol), "child_rows"))
    parts.append(_failures("revenue_reconciles", "fct_orders", "order_total_revenue",
                           check_revenue_reconciles(star, orders=star.fct_orders, items=star.fct_order_items)))
    parts.append(_failures("rfm_reconciles", "fct_customer_rfm", "customer_id", check_rfm_reconciles(star)))
    return [_union(parts[i::number]).selectExpr("*", "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status")
            for i in range(number)]


# Models in which a second key column tells the rows of an order apart.
ROW_NUMBERS = {"stg_order_items": "order_item_id", "fct_order_items": "order_item_id",
               "stg_order_payments": "payment_sequential"}


def quality_failures(star: StarSchema) -> DataFrame:
    """The offending rows of every failing data test, one row for each test and key.

    ``key_value`` is the repeated value of a uniqueness test, otherwise the first column of the
    offending row, and ``key_number`` the line or payment number where a model has one.
    ``bad_value`` is the value without a parent or outside its domain. ``failing_rows`` counts the model's
    offending rows with that key. A reconciliation that fails has one row without a key. Tests that pass have none.

    It reads the same rules as ``quality_report``: for each test the failures there equal the number of rows
    here (uniqueness tests) or the sum of ``failing_rows`` (all others). Each model's row rules share one pass.
    Keys are first compared by their hashes, which are stored where they fail; only the rows behind
    these are then grouped and joined by the keys themselves.
    """
    parts = [_failing_rows(_model(star, model), model, rules) for model, rules in _row_rules().items()]
    suspects = _suspects(star)
    for model, column in STAGING_KEYS + OTHER_KEYS:
        if (model, column) in suspects:
            rows = _behind(suspects[model, column], _model(star, model), column)
            repeated = checks.repeated_values(rows, column)
            parts.append(_keyed(repeated, model, "unique", column, F.col(column), F.lit(None), F.col("occurrences")))
    for model, first, second in COMPOSITE_KEYS:
        if (model, first, second) in suspects:
            rows = _behind(suspects[model, first, second], star.model(model), first, second)
            repeated = checks.repeated_combinations(rows, [first, second])
            parts.append(_keyed(repeated, model, "unique_combination", f"{first}, {second}", F.col(first),
                                F.col(second), F.col("occurrences")))
    for child, column, parent, parent_column in STAGING_RELATIONSHIPS + MART_RELATIONSHIPS:
        if (child, column, parent, parent_column) not in suspects:
            continue
        hashes = suspects[child, column, parent, parent_column]
        rows = _behind(hashes, star.model(child), column)
        key, number = F.col(rows.columns[0]).alias("_key"), _row_number(child).alias("_number")
        parents = (_behind(hashes, star.model(parent), parent_column)
                   .select(F.col(parent_column).alias("_parent")))
        orphans = (rows.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_parent"), "left_anti")
                   .groupBy(key, number, F.col(column).alias("_bad")).agg(F.count(F.lit(1)).alias("_rows")))
        parts.append(_keyed(orphans, child, "relationship", column, F.col("_key"), F.col("_number"), F.col("_rows"),
                            F.col("_bad")))
    totals = (("revenue_reconciles", "fct_orders", "order_total_revenue",
               check_revenue_reconciles(star, orders=star.fct_orders, items=star.fct_order_items)),
              ("rfm_reconciles", "fct_customer_rfm", "customer_id", check_rfm_reconciles(star)))
    for test, model, column, failing in totals:
        parts.append(_keyed(failing, model, test, column, F.lit(None), F.lit(None), F.lit(1)))
    return _union(parts)


# So many hashes are sent to every task; with more, the rows are dealt out by them.
FEW_KEYS = 500_000


def _behind(hashes: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key has one of the hashes."""
    return rows.join(hashes, checks.key_digest(*key)[0] == F.col("_key0"), "left_semi")


def _suspects(star: StarSchema) -> dict[tuple[str, ...], DataFrame]:
    """For each key or relationship that fails, the hashes of its failing keys; those that pass are left out."""
    found = {(model, column): checks.repeated_hashes(_model(star, model), [column])
             for model, column in STAGING_KEYS + OTHER_KEYS}
    found |= {(model, *key): checks.repeated_hashes(star.model(model), key) for model, *key in COMPOSITE_KEYS}
    found |= {(child, column, parent, parent_column):
              checks.orphan_hashes(star.model(child), column, star.model(parent), parent_column)
              for child, column, parent, parent_column in STAGING_RELATIONSHIPS + MART_RELATIONSHIPS}
    stored = publish_table(_union([hashes.withColumn("rule", F.lit(i)) for i, hashes in enumerate(found.values())]),
                           f"{shared_work_dir(star.spark, 'suspects')}/hashes")
    numbers = {row["rule"]: row["count"] for row in stored.groupBy("rule").count().collect()}
    kept = {}
    for i, rule in enumerate(found):
        if i in numbers:
            hashes = stored.where(F.col("rule") == i).select("_key0")
            kept[rule] = F.broadcast(hashes) if numbers[i] <= FEW_KEYS else hashes
    return kept


def _row_number(model: str) -> Column:
    return F.col(ROW_NUMBERS[model]) if model in ROW_NUMBERS else F.lit(None).cast("int")


def _keyed(rows: DataFrame, model: str, test: str, column: str, key: Column, number: Column, count: Column,
           bad: Column | None = None) -> DataFrame:
    names = {"model_name": model, "test_name": test, "column_name": column}
    return rows.select(*(F.lit(value).alias(name) for name, value in names.items()),
                       key.cast("string").alias("key_value"), number.cast("int").alias("key_number"),
                       (F.lit(None) if bad is None else bad).cast("string").alias("bad_value"),
                       count.cast("long").alias("failing_rows"))


def _failing_rows(df: DataFrame, model: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """The rows that fail any of a model's row rules, once for each rule."""
    def failure(test: str, column: str, condition: str) -> Column:
        bad = F.col(column).cast("string") if test == "accepted_values" else F.lit(None).cast("string")
        return F.when(F.expr(condition), F.struct(F.lit(test).alias("test_name"), F.lit(column).alias("column_name"),
                                                  bad.alias("bad_value")))

    key = F.col(df.columns[0]).cast("string").alias("key_value")
    failed = F.explode(F.array_compact(F.array(*(failure(*rule) for rule in rules)))).alias("failed")
    return (df.where(" OR ".join(f"({condition})" for _, _, condition in rules))
            .select(key, _row_number(model).alias("key_number"), failed)
            .groupBy(F.lit(model).alias("model_name"), "failed.test_name", "failed.column_name", "key_value",
                     "key_number", "failed.bad_value").agg(F.count(F.lit(1)).alias("failing_rows")))
