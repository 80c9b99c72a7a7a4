WITH cells (source, number, day) AS (
    SELECT unnest(['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']),
           CAST(unnest([age, @read_dollars(balance), duration, campaign, pdays, previous]) AS DECIMAL(18, 2)), CAST(NULL AS DATE)
    FROM marketing_campaign_deposit
    UNION ALL SELECT 'birth_date', NULL, birth_date FROM dw_customers
    UNION ALL SELECT 'account_balance', @stored_money(account_balance), NULL FROM dw_customers
    UNION ALL SELECT 'transaction_date', NULL, transaction_date FROM dw_transactions
    UNION ALL SELECT 'transaction_amount', amount, NULL FROM @stored_transactions
)
SELECT column_name, count(number) + count(day) AS filled_rows, count(source) - count(number) - count(day) AS null_rows,
       min(number) AS min_number, max(number) AS max_number, min(day) AS min_date, max(day) AS max_date
FROM unnest(['age', 'balance', 'duration', 'campaign', 'pdays', 'previous', 'birth_date', 'account_balance',
             'transaction_date', 'transaction_amount']) AS audited (column_name)
LEFT JOIN cells ON source = column_name
GROUP BY column_name
