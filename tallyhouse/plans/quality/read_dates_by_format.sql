WITH formats (place, format, pattern, day_at, month_at, year_at) AS (VALUES
    (1, 'd/M/yy', '(\d\d?)/(\d\d?)/(\d\d|\d{4})', 1, 2, 3),
    (2, 'yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)', 3, 2, 1),
    (3, 'd-M-yy', '(\d\d?)-(\d\d?)-(\d\d|\d{4})', 1, 2, 3),
    (4, 'M/d/yy', '(\d\d?)/(\d\d?)/(\d\d|\d{4})', 2, 1, 3),
    (5, 'd/M/yy H:mm', '(\d\d?)/(\d\d?)/(\d\d|\d{4}) ([01]?\d|2[0-3]):[0-5]\d', 1, 2, 3)
), texts AS (
    SELECT customerdob AS text FROM bank_feed UNION SELECT transactiondate FROM bank_feed
), day_first AS (
    SELECT text, place, format, regexp_extract_all(text, '\d+') AS numbers,
           numbers[day_at] || '/' || numbers[month_at] || '/' || numbers[year_at] AS reordered
    FROM texts JOIN formats ON regexp_full_match(trim(text, ' '), pattern)
), readings AS (
    SELECT text, arg_min(day, place) AS day, arg_min(format, place) AS format
    FROM (SELECT *, @read_date(reordered) AS day FROM day_first) WHERE day IS NOT NULL GROUP BY text
)
SELECT nullif(transactionid, '') AS transaction_id, nullif(customerid, '') AS customer_id,
       born.day AS birth_date, born.format AS birth_format, paid.day AS transaction_date, paid.format AS transaction_format
FROM bank_feed LEFT JOIN readings born ON born.text = customerdob LEFT JOIN readings paid ON paid.text = transactiondate
