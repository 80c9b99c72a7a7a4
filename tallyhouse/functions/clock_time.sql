-- HHmmss without leading zeros, written as HH:mm:ss.
CASE WHEN regexp_full_match(lpad($1, 6, '0'), '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
     THEN regexp_replace(lpad($1, 6, '0'), '(..)(..)(..)', '\1:\2:\3') END
