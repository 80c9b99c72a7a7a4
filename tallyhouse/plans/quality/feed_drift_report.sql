WITH sides AS (
    SELECT true AS in_feed, moment, amount FROM @feed_read
    UNION ALL SELECT false, moment, amount FROM @stored_transactions
), buckets AS (
    SELECT in_feed, unnest(['hour', 'amount']) AS feature,
           CAST(coalesce(unnest([hour(moment),
               CASE WHEN abs(amount) < 1 THEN 0 ELSE length(CAST(abs(amount) AS VARCHAR)) - 3 END]), -1) AS INTEGER) AS bucket
    FROM sides
), counts AS (
    SELECT feature, bucket, count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows
    FROM buckets GROUP BY feature, bucket
), shares AS (
    SELECT *, (feed_rows + 0.5e0) / (sum(feed_rows) OVER same + 0.5e0 * count(*) OVER same) AS new,
           (stored_rows + 0.5e0) / (sum(stored_rows) OVER same + 0.5e0 * count(*) OVER same) AS old
    FROM counts WINDOW same AS (PARTITION BY feature)
)
SELECT feature, bucket, feed_rows, stored_rows, sum((new - old) * ln(new / old)) OVER (PARTITION BY feature) AS psi FROM shares
