WITH dated AS (SELECT *, greatest(created_at, updated_at) AS touched_at, TIMESTAMP '2024-04-01' AS mark FROM marketing_campaign_deposit)
SELECT loan_data_id,
       CASE WHEN created_at > mark THEN 'new' WHEN touched_at IS NULL THEN 'undated' ELSE 'changed' END AS change_kind,
       touched_at, @read_dollars(balance) AS balance, CAST(floor(duration / 365) AS INTEGER) AS duration_in_year,
       greatest(mark, max(touched_at) OVER ()) AS next_mark
FROM dated
WHERE touched_at > mark OR touched_at IS NULL
