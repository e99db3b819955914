SELECT *, (epoch_us(posted_at) - epoch_us(overtaken_at)) // 1000 AS exposure_ms
FROM (
    SELECT
        movement_id,
        loan_id,
        posted_at,
        min(posted_at) OVER (ORDER BY movement_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            AS overtaken_at
    FROM movements
    WHERE posted_at IS NOT NULL
)
WHERE overtaken_at < posted_at
