SELECT loan_data_id, education_id, marital_id
FROM marketing_campaign_deposit
ANTI JOIN (SELECT education_id FROM education_status WHERE coalesce(status_value, 'not stated') = 'not stated') USING (education_id)
ANTI JOIN (SELECT marital_id FROM marital_status WHERE coalesce(status_value, 'not stated') = 'not stated') USING (marital_id)
