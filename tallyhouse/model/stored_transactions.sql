-- The stored transactions with their amounts as money and their moments.
SELECT *,
       @stored_money(transaction_amount) AS amount,
       CASE WHEN regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN transaction_date + TRY_CAST(transaction_time AS TIME) END AS moment
FROM dw_transactions
