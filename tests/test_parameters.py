"""Parameterised reports (category slicer, whole calendar, top k) equal hand-written SQL."""

import pytest

from marketstar import jobs
from marketstar.plans.statements import statement
from tests.conftest import assert_same_rows, data_dir, duck_for



@pytest.fixture(scope="module")
def folder_and_duck():
    folder = data_dir("sf0.01")
    duck = duck_for(folder)
    name = duck.sql("SELECT product_category_name_english FROM category_translation "
                    "ORDER BY 1 LIMIT 1 OFFSET 7").fetchall()[0][0]
    return folder, duck, name


def with_models(body: str, models: str) -> str:
    # Reuse the model statements of a registered report, then run a different final SELECT.
    base = statement(models)
    return base[:base.rindex("\nSELECT")] + "\n" + body if base.startswith("WITH") else body


def test_monthly_revenue_for_one_category_over_the_whole_calendar(spark, folder_and_duck):
    folder, duck, category = folder_and_duck
    got = jobs.monthly_revenue(spark, folder, core_only=False, category=category)
    sql = with_models(f"""
        SELECT month_start_date, CAST(revenue AS DECIMAL(23,2)) AS revenue,
               CASE WHEN prev IS NULL OR prev = 0 THEN NULL
                    ELSE (CAST(revenue AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) END AS growth
        FROM (SELECT m.month_start_date, COALESCE(s.revenue, 0) AS revenue,
                     LAG(COALESCE(s.revenue, 0)) OVER (ORDER BY m.month_start_date) AS prev
              FROM (SELECT DISTINCT month_start_date FROM dim_date) m
              LEFT JOIN (SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date,
                                SUM(item_total_revenue) AS revenue
                         FROM fct_order_items WHERE category_name = '{category}' GROUP BY 1) s
                ON s.month_start_date = m.month_start_date) months""", "monthly_revenue")
    expected = duck.sql(sql)
    assert got.count() == 36
    assert_same_rows(got, expected)


def test_sliced_measures_for_one_category(spark, folder_and_duck):
    folder, duck, category = folder_and_duck
    got = jobs.sliced_order_measures(spark, folder, category=category)
    sql = with_models(f"""
        SELECT CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue, COUNT(DISTINCT order_id) AS orders,
               CAST(SUM(item_total_revenue) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value
        FROM fct_order_items WHERE category_name = '{category}'""", "sliced_order_measures")
    assert_same_rows(got, duck.sql(sql))


def test_sliced_measures_for_a_missing_category_is_one_null_row(spark, folder_and_duck):
    folder, _, _ = folder_and_duck
    row = jobs.sliced_order_measures(spark, folder, category="no such category").first()
    assert (row.revenue, row.orders, row.avg_order_value) == (None, 0, None)


@pytest.mark.parametrize("k", [1, 3])
def test_top_categories_with_k(spark, folder_and_duck, k):
    folder, duck, _ = folder_and_duck
    got = jobs.top_categories_per_month(spark, folder, k=k)
    sql = statement("top_categories_per_month").replace("WHERE category_rank <= 5", f"WHERE category_rank <= {k}")
    assert_same_rows(got, duck.sql(sql))


@pytest.mark.parametrize("k", [1, 10])
def test_at_risk_top_k(spark, folder_and_duck, k):
    folder, duck, _ = folder_and_duck
    got = jobs.at_risk_customers(spark, folder, k=k)
    sql = statement("at_risk_customers")
    expected = [r for r in duck.sql(sql).fetchall() if r[0] <= k]
    assert_same_rows(got, expected)
