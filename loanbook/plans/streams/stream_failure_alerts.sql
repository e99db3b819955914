SELECT run_id, service_id, fail_count, first_failed_run_id, failing_since
FROM ${counted_failures}
WHERE alert
