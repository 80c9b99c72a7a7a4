WITH spread AS (
    SELECT *, CASE WHEN age = 0 THEN amount END AS own_amount
    FROM (SELECT transaction_date, customer_id, amount, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM @stored_transactions)
    WHERE transaction_date IS NOT NULL
)
SELECT spread.transaction_date + age AS transaction_date, count(*) FILTER (age = 0) AS transactions,
       @money_sum(own_amount) AS total_amount, count(DISTINCT customer_id) FILTER (age = 0) AS customers,
       count(*) AS week_transactions, @money_sum(amount) AS week_amount, count(DISTINCT customer_id) AS week_customers
FROM spread
GROUP BY 1
HAVING transactions > 0
