WITH cells (column_name, category) AS (
    SELECT unnest(['gender', 'location']), unnest([gender, location]) FROM dw_customers
    UNION ALL
    SELECT unnest(['job', 'contact', 'contact_month', 'poutcome']), unnest([job, contact, contact_month, poutcome])
    FROM marketing_campaign_deposit
)
SELECT column_name, category, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM cells
GROUP BY column_name, category
