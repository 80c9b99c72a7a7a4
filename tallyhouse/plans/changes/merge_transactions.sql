WITH winners AS (
    SELECT transactionid AS transaction_id, customerid AS customer_id, transaction_date, transaction_time,
           CAST(CAST(amount AS VARCHAR) AS DOUBLE) AS transaction_amount
    FROM @feed_read
    WHERE transactionid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_date DESC, amount DESC NULLS LAST,
        transaction_date DESC NULLS LAST, transaction_time DESC NULLS LAST, customerid DESC NULLS LAST) = 1
), written AS (
    SELECT n.*, CASE WHEN o.transaction_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM winners n LEFT JOIN @stored_transactions o USING (transaction_id)
    WHERE o.transaction_id IS NULL OR o.customer_id IS DISTINCT FROM n.customer_id
       OR o.transaction_date IS DISTINCT FROM n.transaction_date OR o.transaction_time IS DISTINCT FROM n.transaction_time
       OR o.amount IS DISTINCT FROM @stored_money(n.transaction_amount)
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (created_at, updated_at), 'kept' FROM dw_transactions ANTI JOIN written USING (transaction_id)
