WITH schedules AS (
    SELECT
        loan_id,
        sum(list_sum([principal_current, principal_late, principal_overdue, principal_not_due]))
            AS principal,
        sum(list_sum([interest_accrued, interest_late, interest_overdue, interest_off_book]))
            AS interest
    FROM installments
    GROUP BY loan_id
)
SELECT
    loan_id,
    CASE
        WHEN principal_balance + interest_balance IS NULL THEN 'null_balance'
        WHEN schedules.loan_id IS NULL THEN 'no_installments'
        ELSE 'mismatch'
    END AS finding,
    principal_balance AS loan_principal,
    coalesce(principal, 0)::DECIMAL(18, 2) AS schedule_principal,
    interest_balance AS loan_interest,
    coalesce(interest, 0)::DECIMAL(18, 2) AS schedule_interest
FROM ${loan_balances}
LEFT JOIN schedules USING (loan_id)
WHERE (loan_principal = schedule_principal AND loan_interest = schedule_interest) IS NOT TRUE
