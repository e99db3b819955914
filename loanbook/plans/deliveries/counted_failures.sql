-- Each run with the failures since its service's last success, and the first of them.
SELECT
    *,
    count(*) FILTER (NOT ok) OVER streak AS fail_count,
    min(run_id) FILTER (NOT ok) OVER streak AS first_failed_run_id,
    arg_min_null(run_ts, run_id) FILTER (NOT ok) OVER streak AS failing_since,
    ok IS FALSE AND (fail_count < 10 OR fail_count % 20 = 0) AS alert
FROM (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY service_id ORDER BY run_id) AS successes
    FROM service_runs
)
WINDOW streak AS (PARTITION BY service_id, successes ORDER BY run_id)
