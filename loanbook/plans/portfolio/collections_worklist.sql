SELECT
    loan_id,
    branch_id,
    row_number() OVER (
        PARTITION BY branch_id ORDER BY past_due_principal DESC, days_past_due DESC, loan_id
    )::INTEGER AS list_rank,
    customer_id,
    past_due_principal,
    days_past_due,
    last_principal_date
FROM ${open_loan_figures}
JOIN ${last_payment_dates} USING (loan_id)
WHERE past_due_principal > 0 AND days_past_due > 0
QUALIFY list_rank <= 5
