SELECT CAST(grouping(job, education, marital) AS INTEGER) AS rollup_level, job, education, marital, count(*) AS contacts,
       count(subscribed_deposit) AS decided, count(*) FILTER (subscribed_deposit) AS subscribed,
       avg(CAST(subscribed_deposit AS INTEGER)) AS conversion_rate, avg(balance) AS mean_balance
FROM @campaign_wide_table
GROUP BY CUBE (job, education, marital)
HAVING count(*) > 0
