WITH dangling (relation, missing_key) AS (
    SELECT 'campaign_education', CAST(education_id AS VARCHAR) FROM marketing_campaign_deposit ANTI JOIN education_status USING (education_id)
    UNION ALL SELECT 'campaign_marital', CAST(marital_id AS VARCHAR) FROM marketing_campaign_deposit ANTI JOIN marital_status USING (marital_id)
    UNION ALL SELECT 'stored_customer', customer_id FROM dw_transactions ANTI JOIN dw_customers USING (customer_id)
    UNION ALL SELECT 'feed_customer', customerid FROM @feed_text ANTI JOIN dw_customers ON customerid = customer_id
)
SELECT relation, missing_key, count(*) AS row_count FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
