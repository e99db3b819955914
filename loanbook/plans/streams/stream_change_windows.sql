SELECT
    time_bucket(INTERVAL 180 SECONDS, posted_at) AS window_start,
    count(*) AS movements,
    count(DISTINCT loan_id) AS loans,
    max(movement_id) AS high_water_mark
FROM movements
WHERE posted_at IS NOT NULL
GROUP BY window_start
