WITH counts AS (
    SELECT 'education_status' AS table_name, row_count, column_name, filled_rows
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @load_education_status)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'marital_status' AS table_name, row_count, column_name, filled_rows
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @load_marital_status)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'marketing_campaign_deposit' AS table_name, row_count, column_name, filled_rows
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @load_campaign_deposits)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'customers' AS table_name, row_count, column_name, filled_rows
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @load_customers)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    SELECT 'transactions' AS table_name, row_count, column_name, filled_rows
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @load_transactions)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
), declared (table_name, names) AS (VALUES
    ('education_status', ['education_id', 'value']),
    ('marital_status', ['marital_id', 'value']),
    ('marketing_campaign_deposit', ['loan_data_id', 'age', 'job', 'marital_id', 'education_id', 'default', 'balance',
        'housing', 'loan', 'contact', 'day', 'month', 'duration', 'duration_in_year', 'campaign',
        'days_since_last_campaign', 'previous_campaign_contacts', 'previous_campaign_outcome', 'subscribed_deposit']),
    ('customers', ['customer_id', 'birth_date', 'gender', 'location', 'account_balance']),
    ('transactions', ['transaction_id', 'customer_id', 'transaction_date', 'transaction_time', 'transaction_amount'])
)
SELECT table_name, column_name, list_position(names || ['created_at', 'updated_at'], column_name) AS column_position,
       row_count, filled_rows
FROM counts JOIN declared USING (table_name)
