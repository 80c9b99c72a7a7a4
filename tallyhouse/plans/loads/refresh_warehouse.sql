WITH stored AS (
    SELECT 'education_status' AS table_name, CAST(0 AS DECIMAL(18, 2)) AS money FROM @load_education_status
    UNION ALL SELECT 'marital_status', 0 FROM @load_marital_status
    UNION ALL SELECT 'marketing_campaign_deposit', balance FROM @load_campaign_deposits
    UNION ALL SELECT 'customers', @stored_money(account_balance) FROM @load_customers
    UNION ALL SELECT 'transactions', @stored_money(transaction_amount) FROM @load_transactions
), sources (table_name, source_rows, candidates) AS (
    SELECT 'education_status', count(*), count(*) FROM education_status
    UNION ALL SELECT 'marital_status', count(*), count(*) FROM marital_status
    UNION ALL SELECT 'marketing_campaign_deposit', count(*), count(*) FROM marketing_campaign_deposit
    UNION ALL SELECT 'customers', count(*), (SELECT count(*) FROM @mapped_customers) FROM bank_feed
    UNION ALL SELECT 'transactions', count(*), (SELECT count(*) FROM @mapped_transactions) FROM bank_feed
)
SELECT sources.table_name, source_rows, count(stored.table_name) AS stored_rows,
       candidates - count(stored.table_name) AS rejected_rows, @money_sum(money) AS money_total
FROM sources LEFT JOIN stored ON stored.table_name = sources.table_name
GROUP BY sources.table_name, source_rows, candidates
