WITH totals AS (
    SELECT DISTINCT
        loan_id, paid_date, sum(paid) OVER (PARTITION BY loan_id ORDER BY paid_date) AS paid_total
    FROM ${principal_paid}
    WHERE paid_date <= ${as_of}
),
targets AS (
    SELECT *, sum(scheduled_principal) OVER (PARTITION BY loan_id ORDER BY installment_no) AS goal
    FROM installments
    WHERE scheduled_principal > 0
)
SELECT
    loan_id,
    installment_no,
    least(
        greatest(coalesce(arg_max(paid_total, paid_date), 0) - (goal - scheduled_principal), 0),
        scheduled_principal
    )::DECIMAL(18, 2) AS covered,
    CASE WHEN covered = scheduled_principal THEN min(paid_date) FILTER (paid_total >= goal) END
        AS settled_date,
    (settled_date - payable_date)::INTEGER AS days_late
FROM targets
LEFT JOIN totals USING (loan_id)
GROUP BY loan_id, installment_no, scheduled_principal, payable_date, goal
