SELECT transactionid, customerid, customerdob, custgender, custlocation, custaccountbalance, transactiondate,
       transactiontime, transactionamount_inr, delivery_date,
       concat_ws(',',
           CASE WHEN transactionid IS NULL THEN 'no_transaction_id' END,
           CASE WHEN customerid IS NULL THEN 'no_customer_id' END,
           CASE WHEN length(rtrim(customerid, ' ')) > 50 THEN 'long_customer_id' END,
           CASE WHEN length(rtrim(custlocation, ' ')) > 255 THEN 'long_location' END,
           CASE WHEN customerdob IS NOT NULL AND birth_date IS NULL THEN 'bad_birth_date' END,
           CASE WHEN custaccountbalance IS NOT NULL AND balance IS NULL THEN 'bad_balance' END,
           CASE WHEN transactiondate IS NOT NULL AND transaction_date IS NULL THEN 'bad_date' END,
           CASE WHEN transactiontime IS NOT NULL AND transaction_time IS NULL THEN 'bad_time' END,
           CASE WHEN transactionamount_inr IS NOT NULL AND amount IS NULL THEN 'bad_amount' END) AS reasons
FROM @feed_read
WHERE reasons <> ''
