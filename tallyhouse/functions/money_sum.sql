-- The exact sum of amounts, 0 if there are none.
CAST(coalesce(sum($1), 0) AS DECIMAL(38, 2))
