SELECT
    posted_at::DATE AS posted_date,
    count(*) FILTER (reached) AS confirmed,
    count(*) FILTER (NOT reached) AS unconfirmed
FROM (
    SELECT
        posted_at,
        EXISTS (
            FROM deliveries
            WHERE object_key = loan_id AND error_kind IS NULL AND status_code < 400
                AND finished_at BETWEEN posted_at AND posted_at + INTERVAL 900 SECONDS
        ) AS reached
    FROM movements
    WHERE loan_id IS NOT NULL AND posted_at IS NOT NULL
)
GROUP BY posted_date
