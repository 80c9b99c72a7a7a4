WITH outcomes (rule, kept) AS (
    SELECT unnest(['birth_year', 'birth_known']), unnest([year(birth_date) <= 2025, birth_date <> DATE '1800-01-01'])
    FROM dw_customers
    UNION ALL
    SELECT unnest(['transaction_year', 'time_format', 'born_before']),
           unnest([year(transaction_date) <= 2025,
                   regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'),
                   birth_date <= transaction_date])
    FROM dw_transactions LEFT JOIN dw_customers USING (customer_id)
    UNION ALL
    SELECT 'audit_order', updated_at >= created_at FROM marketing_campaign_deposit
)
SELECT rule_name, count(rule) FILTER (kept) AS passed_rows, count(rule) FILTER (NOT kept) AS failed_rows,
       count(rule) FILTER (kept IS NULL) AS skipped_rows
FROM unnest(['birth_year', 'birth_known', 'transaction_year', 'time_format', 'born_before', 'audit_order']) AS rules (rule_name)
LEFT JOIN outcomes ON rule = rule_name
GROUP BY rule_name
