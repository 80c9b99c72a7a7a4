WITH visits AS (
    SELECT customer_id, transaction_date,
           CAST(date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM dw_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, transaction_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
