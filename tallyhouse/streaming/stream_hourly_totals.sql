SELECT date_trunc('hour', moment) AS hour_start, count(*) AS transactions, @money_sum(amount) AS total_amount, max(amount) AS max_amount
FROM @feed_read
WHERE moment IS NOT NULL
GROUP BY hour_start
