-- Day/month/year text as a date, a two-digit year being 20yy.
CASE WHEN regexp_full_match($1, ' *[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4}) *') AND NOT contains($1, '/0000')
     THEN CAST(try_strptime(regexp_replace(trim($1, ' '), '/([0-9]{2})$', '/20\1'), '%d/%m/%Y') AS DATE) END
