SELECT gender, count(*) AS customers, min(birth_date) AS min_birth_date, max(birth_date) AS max_birth_date,
       count(*) FILTER (birth_date IS NULL OR birth_date = DATE '1800-01-01') AS unknown_birth_dates,
       @money_sum(balance) AS total_balance
FROM @mapped_customers
WHERE sound
GROUP BY gender
