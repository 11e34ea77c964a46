SELECT customer_segment, segment_count, monetary,
       CAST(ROW_NUMBER() OVER (ORDER BY monetary DESC, customer_segment) AS INTEGER) AS segment_rank
FROM (SELECT customer_segment, COUNT(*) AS segment_count,
             CAST(ROUND(SUM(monetary), 2) AS DECIMAL(38,2)) AS monetary
      FROM fct_customer_rfm GROUP BY customer_segment) seg
