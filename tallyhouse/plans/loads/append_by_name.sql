SELECT * FROM dw_transactions
UNION ALL
SELECT transactionid, customerid, transaction_date, transaction_time, CAST(CAST(amount AS VARCHAR) AS DOUBLE),
       TIMESTAMP '2024-10-16 02:00:00', TIMESTAMP '2024-10-16 02:00:00'
FROM @feed_read
