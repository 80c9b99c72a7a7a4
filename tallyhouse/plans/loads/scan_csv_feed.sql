WITH data_lines AS (
    SELECT file_name, regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1) AS raw
    FROM feed_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), unquoted AS (
    SELECT file_name,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '\"', '"') ELSE f END, '') FOR f IN raw] AS fields
    FROM data_lines
)
SELECT file_name, fields[1] AS transactionid, fields[2] AS customerid, fields[3] AS customerdob, fields[4] AS custgender,
       fields[5] AS custlocation, fields[6] AS custaccountbalance, fields[7] AS transactiondate,
       fields[8] AS transactiontime, fields[9] AS transactionamount_inr
FROM unquoted
