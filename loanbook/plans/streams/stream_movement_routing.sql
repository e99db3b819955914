SELECT
    posted_at::DATE AS posted_date,
    CASE
        WHEN loan_id IS NULL OR op_date IS NULL OR posted_at IS NULL THEN 'invalid'
        WHEN op_date < posted_at::DATE THEN 'back_dated'
        WHEN op_date > posted_at::DATE THEN 'future_dated'
        ELSE 'on_time'
    END AS route,
    count(*) AS movements,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM movements
GROUP BY ALL
