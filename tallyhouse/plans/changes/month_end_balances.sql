WITH reported AS (
    SELECT customer_id, month_end, balance, moment AS reported_at
    FROM (SELECT customerid AS customer_id, balance, moment,
                 unnest([DATE '2024-07-31', DATE '2024-08-31', DATE '2024-09-30']) AS month_end
          FROM @feed_read)
    WHERE customer_id IS NOT NULL AND balance IS NOT NULL AND CAST(moment AS DATE) <= month_end
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_end ORDER BY moment DESC, balance DESC) = 1
), stored AS (
    SELECT customer_id, unnest([DATE '2024-07-31', DATE '2024-08-31', DATE '2024-09-30']) AS month_end,
           @stored_money(account_balance) AS balance
    FROM dw_customers
)
SELECT * FROM reported
UNION ALL
SELECT *, NULL FROM stored ANTI JOIN reported USING (customer_id, month_end)
