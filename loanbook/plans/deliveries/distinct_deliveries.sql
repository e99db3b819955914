-- Each delivery once, with whether it was accepted and its place among its loan's deliveries.
SELECT
    *,
    (error_kind IS NULL AND status_code < 400) IS TRUE AS accepted,
    row_number() OVER (PARTITION BY object_key ORDER BY finished_at NULLS FIRST, delivery_id)
        AS place
FROM (SELECT DISTINCT * FROM deliveries)
