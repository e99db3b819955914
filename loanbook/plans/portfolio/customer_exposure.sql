SELECT
    customer_id,
    count(*) AS open_loans,
    coalesce(sum(principal_balance), 0)::DECIMAL(18, 2) AS principal_balance,
    coalesce(sum(past_due_principal), 0)::DECIMAL(18, 2) AS past_due_principal,
    coalesce(sum(interest_balance), 0)::DECIMAL(18, 2) AS interest_balance,
    coalesce(sum(penalty_balance), 0)::DECIMAL(18, 2) AS penalty_balance,
    coalesce(sum(due_m00), 0)::DECIMAL(18, 2) AS due_this_month,
    max(days_past_due) AS worst_days_past_due,
    first(loan_id ORDER BY days_past_due DESC, loan_id) AS worst_loan_id
FROM ${open_loan_figures}
JOIN customers USING (customer_id)
LEFT JOIN ${monthly_dues_wide} USING (loan_id)
GROUP BY customer_id
