SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY total_amount DESC, customer_id) AS INTEGER) AS place,
       customer_id, total_amount,
       CAST(total_amount AS DOUBLE) / nullif(CAST(sum(total_amount) OVER (PARTITION BY location) AS DOUBLE), 0) AS location_share
FROM (
    SELECT location, customer_id, @money_sum(amount) AS total_amount
    FROM @stored_transactions JOIN dw_customers USING (customer_id)
    WHERE amount IS NOT NULL AND location IS NOT NULL
    GROUP BY location, customer_id
)
QUALIFY place <= 3
