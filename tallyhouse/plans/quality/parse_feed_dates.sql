SELECT column_name, raw_text, @read_date(raw_text) AS parsed_date,
       coalesce(year(@parse_day_first(raw_text)) > 2025, false) AS rolled_back, count(*) AS row_count
FROM @feed_values
WHERE column_name IN ('customerdob', 'transactiondate') AND raw_text IS NOT NULL
GROUP BY column_name, raw_text
