SELECT
    loan_id,
    (principal_current + principal_late + principal_overdue + principal_not_due)::DECIMAL(18, 2)
        AS principal_balance,
    coalesce(principal_late + principal_overdue, 0)::DECIMAL(18, 2) AS past_due_principal,
    (interest_accrued + interest_late + interest_overdue + interest_off_book)::DECIMAL(18, 2)
        AS interest_balance,
    (penalty_current + penalty_overdue + penalty_nonperforming)::DECIMAL(18, 2) AS penalty_balance
FROM loans
