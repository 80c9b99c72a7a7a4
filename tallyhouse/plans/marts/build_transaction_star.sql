WITH members AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, version_no) AS customer_key
    FROM (
        SELECT customer_id, version_no, valid_from, valid_to, location, account_balance FROM @customer_history
        UNION ALL
        SELECT c.customer_id, 0, NULL, h.valid_from, c.location, @stored_money(c.account_balance)
        FROM dw_customers c LEFT JOIN @customer_history h ON h.customer_id = c.customer_id AND h.version_no = 1
    )
), facts AS (
    SELECT *, CASE WHEN regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN transaction_date + TRY_CAST(transaction_time AS TIME) END AS moment
    FROM @merge_transactions
)
SELECT transaction_id, f.customer_id, coalesce(customer_key, 0) AS customer_key,
       coalesce(CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER), 0) AS date_key,
       @stored_money(transaction_amount) AS amount, CAST(isodow(transaction_date) AS INTEGER) AS weekday,
       version_no, location, account_balance
FROM facts f LEFT JOIN members m
  ON m.customer_id = f.customer_id
 AND moment >= coalesce(valid_from, TIMESTAMP '-infinity') AND moment < coalesce(valid_to, TIMESTAMP 'infinity')
