SELECT raw_text, @read_dollars(raw_text) AS balance, row_count
FROM (SELECT balance AS raw_text, count(*) AS row_count FROM marketing_campaign_deposit WHERE balance IS NOT NULL GROUP BY balance)
