SELECT * EXCLUDE (too_long)
FROM @mapped_campaign
WHERE NOT too_long
  AND (education_id IS NULL OR education_id IN (SELECT education_id FROM @load_education_status))
  AND (marital_id IS NULL OR marital_id IN (SELECT marital_id FROM @load_marital_status))
