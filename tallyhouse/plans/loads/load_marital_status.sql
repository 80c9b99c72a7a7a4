SELECT id AS marital_id, value, created_at, updated_at
FROM @mapped_lookups
WHERE table_name = 'marital_status' AND coalesce(length(value), 0) <= 50
QUALIFY value IS NULL OR id = min(id) OVER (PARTITION BY value)
