SELECT
    loan_id AS object_key,
    loan_id || ':' || (SELECT hi FROM ${run_context}) AS idempotency_key,
    1::BIGINT AS outcome_rows,
    1::BIGINT AS audit_rows,
    status_code,
    ok,
    (SELECT id_value FROM ${cursor_advance} WHERE setting = 'cursor_1_1') AS cursor_after
FROM ${incremental_statements}
JOIN ${stand_in_outcomes} USING (loan_id)
