-- A stored double to two places, by its shortest decimal text.
TRY_CAST(round(TRY_CAST(CAST($1 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
