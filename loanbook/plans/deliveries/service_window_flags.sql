SELECT
    run_id,
    (60 * hour(run_ts) + minute(run_ts))::INTEGER AS minute_of_day,
    (run_ts::TIME >= '06:00' AND run_ts::TIME < '23:01') IS TRUE AS in_service,
    (run_ts::TIME >= '22:00' OR run_ts::TIME < '06:00') IS TRUE AS in_overnight
FROM service_runs
