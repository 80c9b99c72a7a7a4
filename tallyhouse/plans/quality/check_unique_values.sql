SELECT table_name, value, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM @mapped_lookups
WHERE value IS NOT NULL
GROUP BY table_name, value
HAVING count(*) > 1
