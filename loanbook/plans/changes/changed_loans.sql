SELECT loan_id, count(*) AS movements, max(movement_id) AS last_movement_id
FROM movements
JOIN ${run_context} ON op_date = business_date
WHERE gate_open AND movement_id > lo AND movement_id <= hi AND loan_id IS NOT NULL
GROUP BY loan_id
