WITH faults (table_name, reasons) AS (
    SELECT table_name,
           [CASE WHEN length(value) > 50 THEN 'long_value' END,
            CASE WHEN value IS NOT NULL AND id > min(id) OVER (PARTITION BY table_name, value) THEN 'repeated_value' END]
    FROM @mapped_lookups
    UNION ALL
    SELECT 'marketing_campaign_deposit',
           [CASE WHEN length(job) > 100 THEN 'long_job' END,
            CASE WHEN length(contact) > 50 THEN 'long_contact' END,
            CASE WHEN length("month") > 10 THEN 'long_month' END,
            CASE WHEN length(previous_campaign_outcome) > 50 THEN 'long_previous_campaign_outcome' END,
            CASE WHEN education_id IS NOT NULL AND education_id NOT IN (SELECT education_id FROM @load_education_status)
                 THEN 'unknown_education_id' END,
            CASE WHEN marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM @load_marital_status)
                 THEN 'unknown_marital_id' END]
    FROM @mapped_campaign
    UNION ALL
    SELECT 'customers',
           [CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
            CASE WHEN length(customer_id) > 50 THEN 'long_customer_id' END,
            CASE WHEN length(location) > 255 THEN 'long_location' END]
    FROM @mapped_customers
    UNION ALL
    SELECT 'transactions',
           [CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' END,
            CASE WHEN count(transaction_id) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_transaction_id' END,
            CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM @load_customers)
                 THEN 'unknown_customer_id' END]
    FROM @mapped_transactions
)
SELECT table_name, reason, count(*) AS rejected_rows
FROM (SELECT table_name, unnest(reasons) AS reason FROM faults)
WHERE reason IS NOT NULL
GROUP BY table_name, reason
