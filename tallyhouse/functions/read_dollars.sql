-- Currency text as a whole number.
TRY_CAST(regexp_extract(replace($1, '$', ''), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
