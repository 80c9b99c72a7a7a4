WITH parsed AS (
    SELECT * EXCLUDE (file_name), left(customerid, 50) || rtrim(substr(customerid, 51), ' ') AS id,
           left(custlocation, 255) || rtrim(substr(custlocation, 256), ' ') AS location
    FROM @scan_csv_feed
), people AS (
    SELECT id, @read_date(customerdob) AS birth_date,
           CASE custgender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS gender,
           location, CAST(CAST(@read_money(custaccountbalance) AS VARCHAR) AS DOUBLE) AS account_balance
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY transactionid, customerdob, custgender, location, custaccountbalance) = 1
        AND length(id) <= 50 AND coalesce(length(location), 0) <= 255
), payments AS (
    SELECT * FROM (
        SELECT DISTINCT transactionid AS transaction_id, customerid AS customer_id,
               @read_date(transactiondate) AS transaction_date, @clock_time(transactiontime) AS transaction_time,
               @read_money(transactionamount_inr) AS amount
        FROM parsed
        WHERE transactionid IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
)
SELECT payments.* EXCLUDE (amount), CAST(CAST(amount AS VARCHAR) AS DOUBLE) AS transaction_amount, people.* EXCLUDE (id)
FROM payments LEFT JOIN people ON id = customer_id
WHERE customer_id IS NULL OR id IS NOT NULL
