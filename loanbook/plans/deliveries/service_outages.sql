WITH counted AS (
    SELECT
        *,
        count(*) FILTER (NOT ok) OVER in_order AS failed,
        count(*) FILTER (ok IS NULL) OVER in_order AS undecided
    FROM service_runs
    WHERE run_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY service_id ORDER BY run_ts, run_id)
)
SELECT
    run_id AS last_ok_run_id,
    service_id,
    run_ts AS down_from,
    lead(run_ts) OVER successes AS down_until,
    lead(failed) OVER successes - failed AS failed_runs,
    lead(undecided) OVER successes - undecided AS unknown_runs
FROM counted
WHERE ok
WINDOW successes AS (PARTITION BY service_id ORDER BY run_ts, run_id)
QUALIFY down_until > down_from + INTERVAL 900 SECONDS
