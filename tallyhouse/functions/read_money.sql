-- Decimal text to two places, halves away from zero.
CASE WHEN regexp_full_match($1, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN TRY_CAST(round(TRY_CAST(trim($1, ' ') AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) END
