SELECT 'custgender' AS column_name, custgender AS bad_value, count(*) AS row_count
FROM bank_feed WHERE custgender NOT IN ('M', 'F', '') GROUP BY custgender
UNION ALL
SELECT 'gender', gender, count(*) FROM dw_customers WHERE gender NOT IN ('Male', 'Female', 'Other') GROUP BY gender
UNION ALL
SELECT 'contact_month', contact_month, count(*)
FROM marketing_campaign_deposit
WHERE contact_month NOT IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
GROUP BY contact_month
