SELECT CAST(grouping(location, month_start) AS INTEGER) AS rollup_level, location, month_start, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, @money_sum(amount) AS total_amount
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start FROM @stored_transactions)
LEFT JOIN dw_customers USING (customer_id)
GROUP BY ROLLUP (location, month_start)
