SELECT customerid AS customer_id, count(*) AS feed_rows, count(DISTINCT birth_date) AS birth_dates,
       count(DISTINCT gender) AS genders, count(DISTINCT custlocation) AS locations,
       min(birth_date) AS min_birth_date, max(birth_date) AS max_birth_date
FROM @feed_read
WHERE customerid IS NOT NULL
GROUP BY customerid
HAVING greatest(birth_dates, genders, locations) > 1
