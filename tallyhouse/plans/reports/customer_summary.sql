SELECT customer_id, count(transaction_id) AS transactions, @money_sum(amount) AS total_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(DISTINCT transaction_date) AS active_days,
       CAST((SELECT max(transaction_date) FROM dw_transactions) - max(transaction_date) AS INTEGER) AS days_since_last
FROM dw_customers LEFT JOIN @stored_transactions USING (customer_id)
GROUP BY customer_id
