WITH limits (table_name, column_name, max_chars) AS (
    VALUES ('education_status', 'status_value', 50), ('marital_status', 'status_value', 50),
           ('marketing_campaign_deposit', 'job', 100), ('marketing_campaign_deposit', 'contact', 50),
           ('marketing_campaign_deposit', 'contact_month', 10), ('marketing_campaign_deposit', 'poutcome', 50),
           ('bank_feed', 'customerid', 50), ('bank_feed', 'custlocation', 255)
), texts (table_name, column_name, raw_text) AS (
    SELECT 'education_status', 'status_value', status_value FROM education_status
    UNION ALL SELECT 'marital_status', 'status_value', status_value FROM marital_status
    UNION ALL SELECT 'marketing_campaign_deposit', unnest(['job', 'contact', 'contact_month', 'poutcome']),
                     unnest([job, contact, contact_month, poutcome]) FROM marketing_campaign_deposit
    UNION ALL SELECT 'bank_feed', column_name, raw_text FROM @feed_values
)
SELECT table_name, column_name, max_chars,
       count(*) FILTER (length(rtrim(raw_text, ' ')) > max_chars) AS too_long_rows,
       count(*) FILTER (length(raw_text) > max_chars AND length(rtrim(raw_text, ' ')) <= max_chars) AS cut_rows,
       CAST(coalesce(max(length(raw_text)), 0) AS INTEGER) AS longest
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, max_chars
