-- Poll by poll: each starts from the cursor that the one before it left.
WITH RECURSIVE today AS (
    SELECT * FROM movements WHERE op_date = ${business_date}
),
polls AS (
    SELECT
        n,
        business_date + to_seconds(180 * n) AS poll_ts,
        gate_open AND poll_ts::TIME >= '06:00' AND poll_ts::TIME < '23:01' AS active
    FROM (SELECT business_date, gate_open, unnest(range(480)) AS n FROM ${run_context})
    WHERE business_date IS NOT NULL
),
cursors (n, cursor_before) AS (
    SELECT 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT n + 1, coalesce(max(movement_id), cursor_before)
    FROM cursors
    JOIN polls USING (n)
    LEFT JOIN today ON active AND posted_at <= poll_ts AND movement_id > cursor_before
    GROUP BY n, cursor_before
)
SELECT
    poll_ts,
    active,
    cursor_before,
    coalesce(max(movement_id), cursor_before) AS cursor_after,
    count(movement_id) AS movements,
    count(DISTINCT loan_id) AS loans
FROM cursors
JOIN polls USING (n)
LEFT JOIN today ON active AND posted_at <= poll_ts AND movement_id > cursor_before
GROUP BY poll_ts, active, cursor_before
