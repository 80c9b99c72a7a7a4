SELECT transactionid AS transaction_id, customerid AS customer_id, transaction_date, transaction_time, amount AS transaction_amount
FROM @feed_read
