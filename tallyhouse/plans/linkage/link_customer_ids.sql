WITH RECURSIVE signed AS (
    SELECT DISTINCT customerid AS id, min(customerid) OVER (PARTITION BY birth_date, custlocation, balance) AS first_id
    FROM @feed_read
    WHERE customerid IS NOT NULL AND birth_date <> DATE '1800-01-01' AND custlocation IS NOT NULL AND balance IS NOT NULL
), links (id, other) AS (
    SELECT id, first_id FROM signed UNION SELECT first_id, id FROM signed
), reached (id, origin) AS (
    SELECT DISTINCT customerid, customerid FROM bank_feed WHERE customerid <> ''
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS id_count
FROM reached
GROUP BY id
