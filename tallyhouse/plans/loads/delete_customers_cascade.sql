WITH deleted AS (SELECT customer_id FROM dw_customers SEMI JOIN customer_deletions USING (customer_id))
SELECT 'customers' AS table_name, customer_id AS row_id, customer_id FROM dw_customers ANTI JOIN deleted USING (customer_id)
UNION ALL
SELECT 'transactions', transaction_id, customer_id FROM dw_transactions ANTI JOIN deleted USING (customer_id)
