SELECT min_balance, max_balance, min_years, max_years, min_birth_date, max_birth_date, male, female, other,
       min_transaction_date, max_transaction_date, late_births + late_transactions AS dates_past_2025,
       missing_times, malformed_times
FROM (SELECT min(balance) AS min_balance, max(balance) AS max_balance,
             min(duration_in_year) AS min_years, max(duration_in_year) AS max_years
      FROM @load_campaign_deposits)
POSITIONAL JOIN
     (SELECT min(birth_date) AS min_birth_date, max(birth_date) AS max_birth_date,
             count(*) FILTER (gender = 'Male') AS male, count(*) FILTER (gender = 'Female') AS female,
             count(*) FILTER (gender = 'Other') AS other, count(*) FILTER (year(birth_date) > 2025) AS late_births
      FROM @load_customers)
POSITIONAL JOIN
     (SELECT min(transaction_date) AS min_transaction_date, max(transaction_date) AS max_transaction_date,
             count(*) FILTER (year(transaction_date) > 2025) AS late_transactions,
             count(*) FILTER (transaction_time IS NULL) AS missing_times,
             count(*) FILTER (transaction_time NOT SIMILAR TO '\d\d:\d\d:\d\d') AS malformed_times
      FROM @load_transactions)
