SELECT *, CAST(NULL AS BIGINT) AS last_change_id FROM marketing_campaign_deposit ANTI JOIN campaign_changes USING (loan_data_id)
UNION ALL
SELECT * EXCLUDE (change_id, is_delete), change_id
FROM campaign_changes
QUALIFY row_number() OVER (PARTITION BY loan_data_id ORDER BY change_id DESC) = 1 AND NOT is_delete
