WITH sent AS (
    SELECT *, object_key AS loan_id
    FROM ${received_figures}
    QUALIFY place = max(place) OVER (PARTITION BY object_key)
)
SELECT *
FROM (
    SELECT
        loan_id,
        CASE
            WHEN b.loan_id IS NULL THEN 'unknown_loan'
            WHEN s.loan_id IS NULL THEN if(o.loan_id IS NULL, NULL, 'never_sent')
            WHEN b.principal_balance IS DISTINCT FROM s.principal_balance
                OR b.past_due_principal IS DISTINCT FROM s.past_due_principal THEN 'stale'
        END AS finding,
        b.principal_balance AS ledger_principal,
        b.past_due_principal AS ledger_past_due,
        s.principal_balance AS sent_principal,
        s.past_due_principal AS sent_past_due,
        s.delivery_id
    FROM ${loan_balances} b
    FULL JOIN sent s USING (loan_id)
    LEFT JOIN ${open_loans} o USING (loan_id)
)
WHERE finding IS NOT NULL
