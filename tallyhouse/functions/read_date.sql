-- The feed's date rule: a year past 2025 goes back one century.
CASE WHEN year(@parse_day_first($1)) > 2025 THEN CAST(@parse_day_first($1) - INTERVAL 100 YEAR AS DATE)
     ELSE @parse_day_first($1) END
