WITH acted AS (
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'inserted'
                WHEN n.customer_id IS NOT NULL
                     AND [CAST(o.birth_date AS VARCHAR), o.gender, o.location, CAST(@stored_money(o.account_balance) AS VARCHAR)]
                         IS DISTINCT FROM
                         [CAST(n.birth_date AS VARCHAR), n.gender, n.location, CAST(@stored_money(n.account_balance) AS VARCHAR)]
                THEN 'updated' ELSE 'kept' END AS action,
           CASE WHEN o.customer_id IS NULL THEN n.created_at ELSE o.created_at END AS first_loaded
    FROM dw_customers o FULL JOIN @load_customers n USING (customer_id)
)
SELECT c.*, action FROM dw_customers c JOIN acted USING (customer_id) WHERE action = 'kept'
UNION ALL
SELECT c.* REPLACE (first_loaded AS created_at), action FROM @load_customers c JOIN acted USING (customer_id) WHERE action <> 'kept'
