SELECT *
FROM ${all_statements@business_date}
JOIN (
    SELECT
        loan_id,
        count(*) AS backlog_movements,
        max(movement_id) AS last_movement_id,
        bool_and(op_date IS DISTINCT FROM ${business_date}) AS missed_by_daily_rule
    FROM movements
    WHERE movement_id
        > coalesce((SELECT id_value FROM control_values WHERE setting = 'cursor_2_1'), 0)
    GROUP BY loan_id
) USING (loan_id)
