WITH paired AS (
    SELECT customer_id, o.customer_id IS NULL AS added, n.customer_id IS NULL AS removed,
           @stored_money(o.account_balance) AS old_balance, n.balance AS new_balance,
           concat_ws(',', CASE WHEN o.birth_date IS DISTINCT FROM n.birth_date THEN 'birth_date' END,
                          CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
                          CASE WHEN o.location IS DISTINCT FROM n.location THEN 'location' END,
                          CASE WHEN old_balance IS DISTINCT FROM new_balance THEN 'account_balance' END) AS differing
    FROM dw_customers o FULL JOIN (SELECT * FROM @mapped_customers WHERE sound) n USING (customer_id)
)
SELECT customer_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN NOT added AND NOT removed THEN differing END AS changed_columns, old_balance, new_balance
FROM paired
WHERE added OR removed OR differing <> ''
