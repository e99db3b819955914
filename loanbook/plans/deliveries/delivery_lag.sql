SELECT
    movement_id,
    loan_id,
    arg_min(delivery_id, place) AS delivery_id,
    (epoch_us(min(finished_at)) - epoch_us(posted_at)) // 1000 AS lag_ms
FROM movements
LEFT JOIN ${distinct_deliveries} ON object_key = loan_id AND accepted AND finished_at >= posted_at
WHERE loan_id IS NOT NULL AND posted_at >= (SELECT min(finished_at) FROM deliveries)
GROUP BY movement_id, loan_id, posted_at
