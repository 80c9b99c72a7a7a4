WITH weighed AS (
    SELECT *, CAST(amount AS DECIMAL(30, 2)) * copies AS sent, CAST(amount AS DECIMAL(30, 2)) * (copies - 1) AS repeated,
           CASE WHEN sound THEN amount END AS loaded, CASE WHEN NOT sound THEN amount END AS rejected
    FROM @mapped_transactions
)
SELECT transaction_date, CAST(sum(copies) AS BIGINT) AS feed_rows, CAST(sum(copies - 1) AS BIGINT) AS repeat_rows,
       count(*) FILTER (sound) AS loaded_rows, count(*) FILTER (NOT sound) AS rejected_rows,
       @money_sum(sent) AS feed_amount, @money_sum(repeated) AS repeat_amount,
       @money_sum(loaded) AS loaded_amount, @money_sum(rejected) AS rejected_amount
FROM weighed
GROUP BY transaction_date
