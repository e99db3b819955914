WITH failing AS (
    SELECT
        object_key,
        arg_max(delivery_id, place) AS last_delivery_id,
        max(place) - coalesce(max(place) FILTER (accepted), 0) AS failures
    FROM ${distinct_deliveries}
    GROUP BY object_key
    HAVING failures > 0
),
resendable AS (
    SELECT * FROM ${all_statements@business_date} JOIN ${stand_in_outcomes} USING (loan_id)
)
SELECT failing.*, loan_id IS NOT NULL AS resent, principal_balance, days_past_due, status_code, ok
FROM failing
LEFT JOIN resendable ON loan_id = object_key
