SELECT
    run_id,
    service_id,
    fail_count,
    alert,
    CASE
        WHEN NOT ok AND fail_count % 20 = 0 THEN (epoch_us(run_ts) - epoch_us(failing_since)) / 1e6
    END AS failing_seconds
FROM ${counted_failures}
