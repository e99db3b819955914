SELECT
    object_key,
    arg_max(delivery_id, place) AS last_delivery_id,
    arg_max(accepted, place) AS in_sync,
    arg_max(delivery_id, place) FILTER (accepted) AS accepted_delivery_id,
    arg_max_null(finished_at, place) FILTER (accepted) AS accepted_at,
    arg_max_null(original_request, place) FILTER (accepted) AS accepted_document
FROM ${distinct_deliveries}
GROUP BY object_key
