WITH paused AS (
    SELECT customerid AS customer_id, moment, amount,
           moment > lag(moment) OVER (PARTITION BY customerid ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
    FROM @feed_read
    WHERE customerid IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY moment) AS session FROM paused
)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS transactions,
       @money_sum(amount) AS total_amount
FROM numbered
GROUP BY customer_id, session
