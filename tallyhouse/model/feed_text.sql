-- The feed with empty text as null.
SELECT nullif(COLUMNS(* EXCLUDE (delivery_date)), ''), delivery_date FROM bank_feed
