-- The feed's different transactions, how often each was sent, and whether it keeps the constraints.
SELECT *,
       transaction_id IS NOT NULL AND count(*) OVER (PARTITION BY transaction_id) = 1
       AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM @mapped_customers WHERE sound)) AS sound
FROM (
    SELECT transactionid AS transaction_id, customerid AS customer_id, transaction_date, transaction_time, amount,
           count(*) AS copies
    FROM @feed_read
    GROUP BY ALL
)
