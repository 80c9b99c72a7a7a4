WITH screened (table_name, bad) AS (
    SELECT table_name, length(value) > 50 OR (value IS NOT NULL AND count(*) OVER (PARTITION BY table_name, value) > 1)
    FROM @mapped_lookups
    UNION ALL
    SELECT 'marketing_campaign_deposit',
           too_long OR (education_id IS NOT NULL AND education_id NOT IN (SELECT education_id FROM education_status))
                    OR (marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM marital_status))
    FROM @mapped_campaign
    UNION ALL
    SELECT 'customers', NOT sound FROM @mapped_customers
    UNION ALL
    SELECT 'transactions',
           transactionid IS NULL OR count(*) OVER (PARTITION BY transactionid) > 1
           OR (customerid IS NOT NULL
               AND customerid NOT IN (SELECT customer_id FROM @mapped_customers WHERE customer_id IS NOT NULL))
    FROM @feed_text
), before (name, rows_before) AS (
    VALUES ('education_status', 0), ('marital_status', 0), ('marketing_campaign_deposit', 0),
           ('customers', (SELECT count(*) FROM dw_customers)), ('transactions', (SELECT count(*) FROM dw_transactions))
), counted AS (
    SELECT name AS table_name, rows_before, count(table_name) AS mapped_rows, count(*) FILTER (bad) AS bad_rows
    FROM before LEFT JOIN screened ON table_name = name
    GROUP BY name, rows_before
)
SELECT table_name, mapped_rows, bad_rows, sum(bad_rows) OVER () = 0 AS published,
       CASE WHEN sum(bad_rows) OVER () = 0 THEN mapped_rows ELSE rows_before END AS rows_after
FROM counted
