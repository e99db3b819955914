WITH parsed AS (
    SELECT
        delivery_id,
        object_key,
        original_request,
        CASE WHEN json_valid(original_request) THEN original_request::JSON END AS document,
        document ->> 'PrestamoId' AS loan,
        document ->> 'EstatusCuenta' AS standing,
        document ->> 'SaldoCuenta' AS principal,
        document ->> 'VencidoCapital' AS past_due,
        document ->> 'DiasVencido' AS late
    FROM ${distinct_deliveries}
),
judged AS (
    SELECT
        *,
        CASE
            WHEN coalesce(original_request, '') = '' THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (loan || standing || past_due || late) IS NULL
                OR NOT json_exists(document, 'SaldoCuenta') THEN 'missing_field'
            WHEN NOT regexp_full_match(coalesce(principal, '0'), '-?\d{1,10}(\.\d\d?)?')
                OR NOT regexp_full_match(past_due, '-?\d{1,10}(\.\d\d?)?')
                OR NOT regexp_full_match(late, '-?\d{1,9}') THEN 'bad_value'
            ELSE 'valid'
        END AS verdict,
        verdict = 'valid' AS usable
    FROM parsed
)
SELECT
    delivery_id,
    object_key,
    verdict,
    CASE WHEN usable THEN standing END AS account_status,
    CASE WHEN usable THEN principal::DECIMAL(12, 2) END AS principal_balance,
    CASE WHEN usable THEN past_due::DECIMAL(12, 2) END AS past_due_principal,
    CASE WHEN usable THEN late::INTEGER END AS days_past_due,
    CASE WHEN usable THEN loan = object_key::VARCHAR END AS key_matches
FROM judged
