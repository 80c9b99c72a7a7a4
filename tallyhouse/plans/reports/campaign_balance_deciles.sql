SELECT decile, count(*) AS contacts, min(balance) AS min_balance, max(balance) AS max_balance,
       avg(CAST(subscribed_deposit AS INTEGER)) AS conversion_rate, avg(CAST("default" AS INTEGER)) AS default_rate
FROM (
    SELECT *, CAST(1 + 10 * (rank() OVER (ORDER BY balance) - 1) // count(*) OVER () AS INTEGER) AS decile
    FROM @mapped_campaign
    WHERE balance IS NOT NULL
)
GROUP BY decile
