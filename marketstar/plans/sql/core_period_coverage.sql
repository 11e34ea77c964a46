SELECT CAST(total AS DECIMAL(23,2)) AS total_revenue, CAST(core AS DECIMAL(23,2)) AS core_revenue,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE CAST(core AS DOUBLE) / CAST(total AS DOUBLE) END
           AS core_share
FROM (SELECT SUM(f.item_total_revenue) AS total,
             COALESCE(SUM(CASE WHEN d.is_core_analysis_period THEN f.item_total_revenue END), 0) AS core
      FROM fct_order_items f LEFT JOIN dim_date d ON d.date_key = f.order_date_key) sums
