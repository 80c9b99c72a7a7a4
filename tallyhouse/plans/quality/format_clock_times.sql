SELECT transactiontime AS raw_text, lpad(transactiontime, 6, '0') AS padded, @clock_time(transactiontime) AS clock_time,
       count(*) AS row_count
FROM bank_feed
WHERE transactiontime <> ''
GROUP BY transactiontime
