WITH numbers AS (
    SELECT DISTINCT TRY_CAST(substr(id, 2) AS BIGINT) AS number
    FROM (SELECT transaction_id AS id FROM dw_transactions UNION ALL SELECT transactionid FROM bank_feed)
    WHERE regexp_full_match(id, 'T[0-9]{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS gap_start, number - 1 AS gap_end, gap_end - gap_start + 1 AS missing_ids
FROM numbers
QUALIFY missing_ids > 0
