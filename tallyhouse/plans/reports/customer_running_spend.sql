SELECT transaction_id, customer_id, moment,
       CAST(coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY moment), 0) AS DECIMAL(38, 2)) AS running_amount,
       count(*) OVER last_day AS day_transactions, CAST(coalesce(sum(amount) OVER last_day, 0) AS DECIMAL(38, 2)) AS day_amount
FROM @stored_transactions
WHERE customer_id IS NOT NULL AND moment IS NOT NULL
WINDOW last_day AS (PARTITION BY customer_id ORDER BY moment RANGE INTERVAL 86399 SECOND PRECEDING)
