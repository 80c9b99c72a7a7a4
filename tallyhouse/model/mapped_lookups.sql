-- Both lookups with their labels cut to the limit where only spaces exceed it.
SELECT table_name, id, left(status_value, 50) || rtrim(substr(status_value, 51), ' ') AS value, created_at, updated_at
FROM (
    SELECT 'education_status' AS table_name, education_id AS id, status_value, created_at, updated_at FROM education_status
    UNION ALL
    SELECT 'marital_status', marital_id, status_value, created_at, updated_at FROM marital_status
)
