SELECT
    end_point,
    date_trunc('hour', finished_at) AS hour_start,
    count(*) AS processed,
    count(*) FILTER (NOT accepted) AS failed,
    count(*) FILTER (error_kind = 'read_timeout') AS timeouts,
    avg(elapsed_ms) FILTER (error_kind IS NULL) AS mean_elapsed_ms
FROM ${distinct_deliveries}
WHERE finished_at IS NOT NULL
GROUP BY ALL
