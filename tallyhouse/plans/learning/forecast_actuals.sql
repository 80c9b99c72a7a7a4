-- The rows of the volume forecast, with all but the forecast itself.
WITH located AS (
    SELECT location, transaction_date - DATE '2024-06-17' AS day
    FROM dw_transactions JOIN dw_customers USING (customer_id)
    WHERE location IS NOT NULL
), outlook AS (
    SELECT location, count(*) FILTER (day BETWEEN -28 AND -1) / 28 AS baseline, unnest(range(14)) AS day
    FROM located
    GROUP BY location
    HAVING min(located.day) < 0
)
SELECT location, DATE '2024-06-17' + CAST(day AS INTEGER) AS forecast_date, coalesce(n, 0) AS actual, baseline
FROM outlook LEFT JOIN (SELECT location, day, count(*) AS n FROM located GROUP BY ALL) USING (location, day)
