SELECT DISTINCT customer_id, requested_at, transactionid AS transaction_id, moment
FROM @feed_read JOIN customer_deletions ON customer_id = customerid
WHERE transactionid IS NOT NULL AND moment > requested_at AND moment <= requested_at + INTERVAL 7 DAY
