SELECT column_name, raw_text, @read_money(raw_text) AS amount,
       CAST(CAST(@read_money(raw_text) AS VARCHAR) AS DOUBLE) AS stored_amount, count(*) AS row_count
FROM @feed_values
WHERE column_name IN ('custaccountbalance', 'transactionamount_inr') AND raw_text IS NOT NULL
GROUP BY column_name, raw_text
