WITH keyed AS (
    SELECT unnest(['transactionid', 'customerid']) AS column_name, unnest([transactionid, customerid]) AS key_value,
           [transactionid, customerid, customerdob, custgender, custlocation, custaccountbalance, transactiondate,
            transactiontime, transactionamount_inr] AS fields
    FROM @feed_text
)
SELECT column_name, key_value, count(*) AS row_count, count(DISTINCT fields) AS variants
FROM keyed
GROUP BY column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
