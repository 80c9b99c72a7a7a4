WITH centred AS (
    SELECT transaction_id, customer_id, amount, median(CAST(amount AS DECIMAL(24, 4))) OVER own AS middle
    FROM @stored_transactions
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY count(*) OVER own >= 5
), measured AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY customer_id) AS deviation FROM centred
)
SELECT transaction_id, customer_id, amount, CAST(middle AS DOUBLE) AS median_amount, CAST(deviation AS DOUBLE) AS spread
FROM measured
WHERE deviation > 0 AND abs(amount - middle) > 10 * deviation
