WITH lines AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
           line_no = min(line_no) FILTER (trim(line_text, ' ') <> '') OVER (PARTITION BY file_name) AS is_header,
           string_split(replace(line_text, '\"', ''), '"') AS pieces
    FROM feed_lines
), counted AS (
    SELECT *, NOT blank AND NOT is_header AS is_data,
           1 + list_sum([length(piece) - length(replace(piece, ',', '')) FOR piece IN pieces[1:-1:2]]) AS fields
    FROM lines
)
SELECT file_name,
       count(*) FILTER (is_header AND line_text = 'TransactionID,CustomerID,CustomerDOB,CustGender,CustLocation,'
                        || 'CustAccountBalance,TransactionDate,TransactionTime,TransactionAmount (INR)') = 1 AS header_ok,
       count(*) FILTER (blank) AS blank_lines, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND fields < 9) AS short_lines, count(*) FILTER (is_data AND fields > 9) AS long_lines,
       count(*) FILTER (is_data) - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM counted
GROUP BY file_name
