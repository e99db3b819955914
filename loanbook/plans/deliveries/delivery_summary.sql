SELECT
    run_id,
    count(*) AS processed,
    count(*) FILTER (accepted) AS succeeded,
    count(*) FILTER (NOT accepted) AS failed,
    (epoch_us(max(finished_at)) - epoch_us(max(run_ts))) / 1e6 AS seconds
FROM ${distinct_deliveries}
LEFT JOIN service_runs USING (run_id)
GROUP BY run_id
