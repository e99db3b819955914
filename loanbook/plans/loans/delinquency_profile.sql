WITH marked AS (
    SELECT
        loan_id,
        installment_no,
        due_date,
        upper(status) IN ('A', 'B') AS late,
        start_date <= ${as_of} AND upper(status) <> 'P' AS active
    FROM installments
)
SELECT
    loan_id,
    first_default_date,
    min(due_date) FILTER (late) AS oldest_due_date,
    coalesce(${as_of} - min(due_date) FILTER (late), 0)::INTEGER AS days_past_due,
    max(installment_no) FILTER (active) AS current_installment,
    CASE WHEN bool_or(active) THEN count(*) FILTER (active AND late) END AS late_count
FROM loans
LEFT JOIN marked USING (loan_id)
GROUP BY loan_id, first_default_date
