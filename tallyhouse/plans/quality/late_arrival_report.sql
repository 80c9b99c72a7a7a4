WITH lags AS (
    SELECT delivery_date, CAST(delivery_date - transaction_date AS INTEGER) AS days FROM @feed_read
), covered AS (
    SELECT *, 100 * count(days) OVER (PARTITION BY delivery_date ORDER BY days) >= 95 * count(days) OVER (PARTITION BY delivery_date) AS covers
    FROM lags
)
SELECT delivery_date, count(*) FILTER (days IS NULL) AS undated_rows, count(*) FILTER (days < 0) AS early_rows,
       count(*) FILTER (days IN (0, 1)) AS on_time_rows, count(*) FILTER (days > 1) AS late_rows,
       max(days) AS max_lag, min(days) FILTER (covers) AS p95_lag
FROM covered
GROUP BY delivery_date
