SELECT customerid AS customer_id, birth_date, gender, custlocation AS location,
       CAST(CAST(balance AS VARCHAR) AS DOUBLE) AS account_balance, moment AS as_of
FROM @feed_read
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customerid ORDER BY moment DESC NULLS LAST, transactionid, customerdob, custgender, custlocation, custaccountbalance) = 1
