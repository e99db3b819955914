SELECT
    delivery_id, run_id, o.object_key, end_point, o.status_code, o.reason, message, original_request
FROM ${delivery_outcomes} o
JOIN ${distinct_deliveries} USING (delivery_id)
WHERE NOT ok
