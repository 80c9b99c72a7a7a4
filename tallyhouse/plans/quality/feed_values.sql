-- Every field of every feed row, as a column name and a value.
FROM (SELECT * EXCLUDE (delivery_date) FROM @feed_text) UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(*)))
