SELECT nullif(transaction_id, '') AS transaction_id, nullif(t.customer_id, '') AS customer_id, transaction_date, amount,
       nullif(gender, '') AS gender, nullif(location, '') AS location,
       coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS export_month
FROM @stored_transactions t LEFT JOIN dw_customers c ON c.customer_id = t.customer_id
