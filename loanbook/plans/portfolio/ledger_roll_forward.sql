-- Every figure is summed afresh from the entries, rather than carried from month to month.
WITH entries AS (
    SELECT product_id, date_trunc('month', day)::DATE AS month, flow, e.amount
    FROM (
        SELECT loan_id, op_date AS day, amount,
            CASE
                WHEN kind = 'disbursement' THEN 'disbursed'
                WHEN kind IN ('interest_accrual', 'penalty') THEN 'charged'
                WHEN kind IN ('principal_payment', 'interest_payment') THEN 'collected'
                WHEN kind = 'write_off' THEN 'written_off'
                ELSE 'adjusted'
            END AS flow
        FROM movements
        UNION ALL
        SELECT loan_id, received_date, amount, 'recovered' FROM recoveries
    ) e
    LEFT JOIN loans USING (loan_id)
    WHERE day IS NOT NULL
),
months AS (
    SELECT product_id, unnest(
        generate_series(min(month), (SELECT max(month) FROM entries), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM entries
    GROUP BY product_id
)
SELECT
    m.product_id,
    month_start,
    coalesce(sum(amount) FILTER (month < month_start AND flow <> 'recovered'), 0) AS opening_balance,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'disbursed'), 0) AS disbursed,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'charged'), 0) AS charged,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'collected'), 0) AS collected,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'written_off'), 0) AS written_off,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'adjusted'), 0) AS adjusted,
    coalesce(sum(amount) FILTER (flow <> 'recovered'), 0) AS closing_balance,
    coalesce(sum(amount) FILTER (month = month_start AND flow = 'recovered'), 0) AS recovered,
    -written_off - recovered AS net_loss
FROM months m
JOIN entries e ON m.product_id IS NOT DISTINCT FROM e.product_id AND month <= month_start
GROUP BY m.product_id, month_start
