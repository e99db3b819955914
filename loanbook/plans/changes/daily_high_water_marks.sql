SELECT
    op_date,
    count(*) AS movements,
    count(DISTINCT loan_id) AS loans,
    min(movement_id) AS first_movement_id,
    max(movement_id) AS high_water_mark,
    count(*) FILTER (posted_at::DATE > op_date) AS posted_later
FROM movements
WHERE op_date IS NOT NULL
GROUP BY op_date
