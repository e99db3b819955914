SELECT
    delivery_id,
    object_key,
    status_code,
    reason,
    response_text AS message,
    accepted AS ok,
    elapsed_ms
FROM ${distinct_deliveries}
WHERE error_kind IS NULL
UNION
SELECT delivery_id, object_key, 504, 'Timeout Error', error_message, false, NULL
FROM deliveries
WHERE error_kind = 'read_timeout'
UNION
SELECT delivery_id, object_key, 500, 'Task Exception', error_message, false, NULL
FROM deliveries
WHERE error_kind <> 'read_timeout'
