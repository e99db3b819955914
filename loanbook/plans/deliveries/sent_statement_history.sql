WITH sends AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY object_key ORDER BY place) - row_number() OVER (
            PARTITION BY
                object_key, account_status, principal_balance, past_due_principal, days_past_due
            ORDER BY place
        ) AS stretch
    FROM ${received_figures}
    WHERE finished_at IS NOT NULL
)
SELECT
    object_key,
    row_number() OVER in_order AS version_no,
    account_status,
    principal_balance,
    past_due_principal,
    days_past_due,
    min(finished_at) AS valid_from,
    lead(min(finished_at)) OVER in_order AS valid_to,
    count(*) AS sends
FROM sends
GROUP BY object_key, account_status, principal_balance, past_due_principal, days_past_due, stretch
WINDOW in_order AS (PARTITION BY object_key ORDER BY min(place))
