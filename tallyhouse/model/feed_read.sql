-- Every feed row with the readings of its fields.
SELECT *, transaction_date + CAST(transaction_time AS TIME) AS moment
FROM (
    SELECT *,
           @read_date(customerdob) AS birth_date,
           CASE custgender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS gender,
           @read_money(custaccountbalance) AS balance,
           @read_date(transactiondate) AS transaction_date,
           @clock_time(transactiontime) AS transaction_time,
           @read_money(transactionamount_inr) AS amount
    FROM @feed_text
)
