SELECT customer_id, birth_date, gender, location, CAST(CAST(balance AS VARCHAR) AS DOUBLE) AS account_balance,
       TIMESTAMP '2024-10-16 02:00:00' AS created_at, TIMESTAMP '2024-10-16 02:00:00' AS updated_at
FROM @mapped_customers
WHERE sound
