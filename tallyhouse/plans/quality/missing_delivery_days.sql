SELECT lag(delivery_date) OVER (ORDER BY delivery_date) + 1 AS first_day, delivery_date - 1 AS last_day,
       last_day - first_day + 1 AS missing_days
FROM (SELECT DISTINCT delivery_date FROM bank_feed)
QUALIFY missing_days > 0
