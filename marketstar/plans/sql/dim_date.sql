SELECT CAST(d AS DATE) AS date_key,
       CAST(year(d) AS INTEGER) AS year_number,
       CAST(quarter(d) AS INTEGER) AS quarter_number,
       CAST(month(d) AS INTEGER) AS month_number,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       (d >= DATE '2017-01-01' AND d < DATE '2018-09-01') AS is_core_analysis_period
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) AS spine(d)
