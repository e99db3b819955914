SELECT
    delivery_id,
    run_id,
    o.object_key,
    original_request,
    end_point,
    o.status_code,
    o.reason,
    message,
    ok,
    o.elapsed_ms,
    CASE WHEN ok THEN finished_at END AS accepted_at,
    finished_at::DATE AS audit_date,
    1 AS object_type,
    1 AS service_id,
    1 AS attempts
FROM ${delivery_outcomes} o
JOIN ${distinct_deliveries} USING (delivery_id)
