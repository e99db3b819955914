-- The principal on each dated payment line.
SELECT
    loan_id,
    paid_date,
    coalesce(principal_regular, 0) + coalesce(principal_late, 0) + coalesce(principal_overdue, 0)
        AS paid
FROM payments
WHERE paid_date IS NOT NULL
