-- One row per customer id in the feed, and whether it keeps the constraints.
SELECT *, customer_id IS NOT NULL AND length(customer_id) <= 50 AND coalesce(length(location), 0) <= 255 AS sound
FROM (
    SELECT left(customerid, 50) || rtrim(substr(customerid, 51), ' ') AS customer_id, birth_date, gender,
           left(custlocation, 255) || rtrim(substr(custlocation, 256), ' ') AS location, balance
    FROM @feed_read
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY transactionid, customerdob, custgender, location, custaccountbalance) = 1
)
