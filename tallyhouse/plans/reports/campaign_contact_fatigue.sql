SELECT *, subscribed / contacts AS conversion_rate,
       sum(subscribed) OVER (PARTITION BY previous_outcome ORDER BY calls)
       / nullif(sum(subscribed) OVER (PARTITION BY previous_outcome), 0) AS captured_share
FROM (
    SELECT poutcome AS previous_outcome, campaign AS calls, count(*) AS contacts, count(*) FILTER (subscribed_deposit) AS subscribed
    FROM marketing_campaign_deposit
    WHERE campaign IS NOT NULL AND subscribed_deposit IS NOT NULL
    GROUP BY poutcome, campaign
)
