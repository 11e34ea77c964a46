SELECT customer_segment, CAST(seg_rank AS INTEGER) AS segment_rank, person_share, revenue_share,
       SUM(revenue_share) OVER (ORDER BY seg_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_revenue_share
FROM (SELECT customer_segment,
             ROW_NUMBER() OVER (ORDER BY spend DESC, customer_segment) AS seg_rank,
             CAST(people AS DOUBLE) / SUM(people) OVER () AS person_share,
             CASE WHEN SUM(spend) OVER () = 0 THEN NULL
                  ELSE CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER () AS DOUBLE) END AS revenue_share
      FROM (SELECT customer_segment, COUNT(*) AS people, SUM(monetary) AS spend
            FROM fct_customer_rfm GROUP BY customer_segment) seg) shares
