SELECT job, count(*) AS contacts, count(subscribed_deposit) AS decided, count(*) FILTER (subscribed_deposit) AS subscribed,
       CAST(coalesce(sum(@read_dollars(balance)), 0) AS BIGINT) AS total_balance
FROM @apply_campaign_changes
GROUP BY job
