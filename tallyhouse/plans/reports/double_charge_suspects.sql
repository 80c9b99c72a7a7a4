SELECT * REPLACE (CAST(gap_seconds AS INTEGER) AS gap_seconds)
FROM (
    SELECT transaction_id, lag(transaction_id) OVER equal_charges AS previous_id, customer_id, amount,
           datediff('second', lag(moment) OVER equal_charges, moment) AS gap_seconds
    FROM @stored_transactions
    WHERE customer_id IS NOT NULL AND moment IS NOT NULL AND amount > 0
    WINDOW equal_charges AS (PARTITION BY customer_id, amount ORDER BY moment, transaction_id)
    QUALIFY gap_seconds <= 120
)
