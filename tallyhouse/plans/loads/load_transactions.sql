SELECT transaction_id, customer_id, transaction_date, transaction_time,
       CAST(CAST(amount AS VARCHAR) AS DOUBLE) AS transaction_amount,
       TIMESTAMP '2024-10-16 02:00:00' AS created_at, TIMESTAMP '2024-10-16 02:00:00' AS updated_at
FROM @mapped_transactions
WHERE sound
