SELECT loan_data_id, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, loan_data_id) AS serial_id
FROM marketing_campaign_deposit
