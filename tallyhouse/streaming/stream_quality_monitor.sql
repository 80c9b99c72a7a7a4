SELECT delivery_date, count(*) AS feed_rows, count(*) FILTER (transactionid IS NULL OR customerid IS NULL) AS no_id_rows,
       count(*) - count(transaction_date) AS no_date_rows, count(*) - count(transaction_time) AS no_time_rows,
       count(*) - count(amount) AS no_amount_rows,
       count(*) FILTER (transactionid IS NULL OR customerid IS NULL OR moment IS NULL OR amount IS NULL) AS faulty_rows,
       50 * faulty_rows > feed_rows AS alert
FROM @feed_read
GROUP BY delivery_date
