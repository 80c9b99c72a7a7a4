WITH aged AS (
    SELECT customer_id, gender, amount,
           CASE WHEN birth_date <> DATE '1800-01-01' AND birth_date <= transaction_date
                THEN year(transaction_date) - year(birth_date)
                     - CAST(strftime(transaction_date, '%m%d') < strftime(birth_date, '%m%d') AS INTEGER) END AS age
    FROM @stored_transactions JOIN dw_customers USING (customer_id)
    WHERE amount IS NOT NULL
)
SELECT CAST(age // 10 * 10 AS INTEGER) AS age_band, gender, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       @money_sum(amount) AS total_amount, CAST(median(CAST(amount AS DECIMAL(24, 4))) AS DOUBLE) AS median_amount
FROM aged
GROUP BY age_band, gender
