WITH paid_lines AS (
    SELECT
        loan_id,
        paid_date AS value_date,
        count(*) AS n,
        sum(list_sum([
            principal_regular, principal_late, principal_overdue,
            interest_regular, interest_late, interest_overdue
        ])) AS amount
    FROM payments
    GROUP BY ALL
),
entries AS (
    SELECT loan_id, op_date AS value_date, count(*) AS n, -sum(amount) AS amount
    FROM movements
    WHERE kind IN ('principal_payment', 'interest_payment')
    GROUP BY ALL
)
SELECT
    loan_id,
    value_date,
    coalesce(p.n, 0) AS payment_lines,
    coalesce(e.n, 0) AS ledger_entries,
    coalesce(p.amount, 0)::DECIMAL(18, 2) AS paid,
    coalesce(e.amount, 0)::DECIMAL(18, 2) AS booked,
    (paid - booked)::DECIMAL(18, 2) AS difference
FROM paid_lines p
FULL JOIN entries e USING (loan_id, value_date)
WHERE loan_id IS NOT NULL AND value_date IS NOT NULL AND difference <> 0
