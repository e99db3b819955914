SELECT
    setting, text_value, date_value, coalesce(hi, id_value) AS id_value, hi IS NOT NULL AS advanced
FROM control_values
FULL JOIN (
    SELECT 'cursor_1_1' AS setting, hi FROM ${run_context} WHERE gate_open AND hi > lo
) USING (setting)
