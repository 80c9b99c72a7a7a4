WITH states AS (
    SELECT customerid AS customer_id, moment, birth_date, gender, custlocation AS location, balance,
           [CAST(birth_date AS VARCHAR), gender, custlocation, CAST(balance AS VARCHAR)] AS state
    FROM @feed_read
    WHERE customerid IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, moment ORDER BY transactionid, customerdob, custgender, custlocation, custaccountbalance) = 1
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY moment)
)
SELECT customer_id, CAST(row_number() OVER in_time AS INTEGER) AS version_no, moment AS valid_from,
       lead(moment) OVER in_time AS valid_to, birth_date, gender, location, balance AS account_balance
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY moment)
