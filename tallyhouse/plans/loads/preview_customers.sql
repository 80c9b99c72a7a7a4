SELECT customer_id, birth_date, gender, location, balance AS account_balance FROM @mapped_customers
