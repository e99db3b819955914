WITH settings AS (
    SELECT
        ${business_date} AS business_date,
        (SELECT upper(text_value) FROM control_values WHERE setting = 'day_close') AS day_close,
        (SELECT id_value FROM control_values WHERE setting = 'cursor_1_1') AS stored_cursor
)
SELECT
    business_date,
    day_close,
    (day_close = 'N' AND business_date IS NOT NULL) IS TRUE AS gate_open,
    coalesce(stored_cursor, 0) AS lo,
    (SELECT max(movement_id) FROM movements WHERE op_date = business_date) AS hi
FROM settings
