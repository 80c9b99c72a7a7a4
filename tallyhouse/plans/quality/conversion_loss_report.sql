WITH readings (source, raw_text, unread) AS (
    SELECT 'customerdob', customerdob, birth_date IS NULL FROM @feed_read
    UNION ALL SELECT 'transactiondate', transactiondate, transaction_date IS NULL FROM @feed_read
    UNION ALL SELECT 'transactiontime', transactiontime, transaction_time IS NULL FROM @feed_read
    UNION ALL SELECT 'custaccountbalance', custaccountbalance, balance IS NULL FROM @feed_read
    UNION ALL SELECT 'transactionamount_inr', transactionamount_inr, amount IS NULL FROM @feed_read
    UNION ALL SELECT 'balance', nullif(balance, ''), @read_dollars(balance) IS NULL FROM marketing_campaign_deposit
), texts AS (
    SELECT source, raw_text, unread AND raw_text IS NOT NULL AS lost, count(*) AS n FROM readings GROUP BY ALL
)
SELECT column_name,
       CAST(coalesce(sum(n) FILTER (raw_text IS NULL), 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(sum(n) FILTER (lost), 0) AS BIGINT) AS lost_rows,
       CAST(coalesce(sum(n) FILTER (raw_text IS NOT NULL AND NOT lost), 0) AS BIGINT) AS converted_rows,
       first(raw_text ORDER BY n DESC, raw_text) FILTER (lost) AS top_lost_text,
       coalesce(max(n) FILTER (lost), 0) AS top_lost_rows
FROM unnest(['customerdob', 'transactiondate', 'transactiontime', 'custaccountbalance', 'transactionamount_inr', 'balance'])
     AS converted (column_name)
LEFT JOIN texts ON source = column_name
GROUP BY column_name
