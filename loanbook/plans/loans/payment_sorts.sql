-- Each payment line of a loan, with whether it pays principal and whether it pays interest.
SELECT
    loan_id,
    paid_date,
    (2 * principal_regular + principal_late + principal_overdue > 0) IS TRUE AS pays_principal,
    (interest_regular + interest_late + interest_overdue > 0) IS TRUE AS pays_interest
FROM payments
WHERE loan_id IS NOT NULL
