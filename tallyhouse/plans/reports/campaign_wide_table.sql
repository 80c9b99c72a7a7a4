SELECT loan_data_id, age, job, e.status_value AS education, m.status_value AS marital, @read_dollars(c.balance) AS balance,
       nullif(pdays, -1) AS days_since_last_campaign, subscribed_deposit,
       (c.education_id IS NOT NULL AND e.education_id IS NULL) OR (c.marital_id IS NOT NULL AND m.marital_id IS NULL) AS broken_reference
FROM marketing_campaign_deposit c
LEFT JOIN education_status e ON e.education_id = c.education_id
LEFT JOIN marital_status m ON m.marital_id = c.marital_id
