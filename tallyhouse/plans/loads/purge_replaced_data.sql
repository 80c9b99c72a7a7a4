WITH stored AS (
    SELECT 'customers' AS table_name, customer_id, @stored_money(account_balance) AS money FROM dw_customers
    UNION ALL SELECT 'transactions', customer_id, @stored_money(transaction_amount) FROM dw_transactions
), deleted AS (
    SELECT customer_id, true AS gone FROM dw_customers SEMI JOIN customer_deletions USING (customer_id)
), marked AS (
    SELECT table_name, gone, CASE WHEN gone IS NULL THEN money END AS money FROM stored LEFT JOIN deleted USING (customer_id)
)
SELECT names.table_name, count(gone) AS deleted_rows, count(marked.table_name) - count(gone) AS stored_rows,
       @money_sum(money) AS money_total, stored_rows AS file_rows, CAST(0 AS BIGINT) AS trace_rows
FROM (VALUES ('customers'), ('transactions')) names (table_name) LEFT JOIN marked ON marked.table_name = names.table_name
GROUP BY names.table_name
