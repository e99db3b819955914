WITH past_cursor AS (
    SELECT *, ${business_date} AS today
    FROM movements
    WHERE movement_id > (SELECT lo FROM ${run_context})
)
SELECT
    movement_id,
    loan_id,
    op_date,
    CASE
        WHEN op_date IS NULL THEN 'undated'
        WHEN op_date < today THEN 'back_dated'
        ELSE 'future_dated'
    END AS lateness,
    EXISTS (FROM past_cursor o WHERE o.loan_id = m.loan_id AND o.op_date = o.today) AS loan_covered
FROM past_cursor m
WHERE today IS NOT NULL AND op_date IS DISTINCT FROM today
