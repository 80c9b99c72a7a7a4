SELECT transactionid AS transaction_id, customerid AS customer_id, transaction_date, transaction_time,
       CAST(CAST(amount AS VARCHAR) AS DOUBLE) AS transaction_amount, delivery_date
FROM @feed_read
WHERE transactionid IS NOT NULL
