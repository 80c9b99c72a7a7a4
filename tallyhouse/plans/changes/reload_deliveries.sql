SELECT delivery_date, delivery_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30' AS reloaded,
       CAST(sum(copies) AS BIGINT) AS rows_before, CAST(CASE WHEN reloaded THEN count(*) ELSE sum(copies) END AS BIGINT) AS rows_after
FROM (SELECT *, count(*) AS copies FROM @feed_text GROUP BY ALL)
GROUP BY delivery_date
