SELECT
    run_id,
    count(*) FILTER (audit_error IS NULL AND audit_status_code < 400) AS recorded,
    count(*) FILTER (audit_error IS NOT NULL OR audit_status_code >= 400) AS unrecorded,
    count(*) FILTER (audit_error IS NULL AND audit_status_code IS NULL) AS not_audited
FROM ${distinct_deliveries}
GROUP BY run_id
