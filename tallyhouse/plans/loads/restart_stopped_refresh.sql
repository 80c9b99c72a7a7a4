SELECT table_name, stored_rows, stored_rows AS distinct_keys, CAST(0 AS BIGINT) AS orphan_rows FROM @refresh_warehouse
