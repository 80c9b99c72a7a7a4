-- The two hexadecimal texts are the example secret under HMAC's outer and inner pad.
WITH people AS (
    SELECT customer_id, gender, location,
           CAST(floor(year(nullif(birth_date, DATE '1800-01-01')) / 10) * 10 AS INTEGER) AS decade
    FROM dw_customers
), first_level AS (
    SELECT *, count(*) OVER (PARTITION BY gender, decade, location) < 10 AS one FROM people
), second_level AS (
    SELECT *, one AND count(*) OVER (PARTITION BY one, gender, decade) < 10 AS two FROM first_level
), third_level AS (
    SELECT *, two AND count(*) OVER (PARTITION BY two, gender) < 10 AS three FROM second_level
)
SELECT sha256(unhex('39243d312c303971373925' || repeat('5c', 53))
           || unhex(sha256(unhex('534e575b465a531b5d534f' || repeat('36', 53)) || encode(customer_id)))) AS customer_token,
       if(two, NULL, decade) AS birth_decade, if(three, NULL, gender) AS gender, if(one, NULL, location) AS location,
       one::INTEGER + two::INTEGER + three::INTEGER AS mask_level,
       count(transaction_id) AS transactions, @money_sum(amount) AS total_amount
FROM third_level LEFT JOIN @stored_transactions USING (customer_id)
GROUP BY 1, 2, 3, 4, 5
