WITH emptied AS (
    SELECT *, CASE tbl WHEN 'education_status' THEN 1 WHEN 'marketing_campaign_deposit' THEN 1
                       WHEN 'customers' THEN 2 WHEN 'transactions' THEN 2 ELSE 3 END AS emptied_at,
           unnest([1, 2]) AS step
    FROM @verify_row_counts
)
SELECT step, tbl AS table_name, CASE WHEN step <= emptied_at THEN row_count ELSE 0 END AS rows_before,
       CASE WHEN step < emptied_at THEN row_count ELSE 0 END AS rows_after
FROM emptied
