SELECT column_name,
       CAST(coalesce(sum(n) FILTER (raw_text IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (raw_text IS NOT NULL), 0) AS BIGINT) AS filled_rows,
       count(raw_text) AS distinct_values,
       CAST(min(length(raw_text)) AS INTEGER) AS min_length, CAST(max(length(raw_text)) AS INTEGER) AS max_length,
       first(raw_text ORDER BY n DESC, raw_text) FILTER (raw_text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (raw_text IS NOT NULL), 0) AS top_rows
FROM unnest(['transactionid', 'customerid', 'customerdob', 'custgender', 'custlocation', 'custaccountbalance',
             'transactiondate', 'transactiontime', 'transactionamount_inr']) AS fields (column_name)
LEFT JOIN (SELECT column_name, raw_text, count(*) AS n FROM @feed_values GROUP BY ALL) USING (column_name)
GROUP BY column_name
