-- The statement of every loan that can have one, of any status; none while the gate is closed.
SELECT
    loan_id,
    customer_id,
    person_ref,
    partner_account,
    tax_id,
    national_id,
    product_code,
    branch_id,
    term_days,
    account_status,
    credit_limit,
    principal_balance,
    past_due_principal,
    coalesce(COLUMNS('^aged_.*'), 0)::DECIMAL(18, 2) AS "\0",
    interest_balance,
    penalty_balance,
    days_past_due,
    coalesce(COLUMNS('^due_m.*'), 0)::DECIMAL(18, 2) AS "\0",
    last_principal_date,
    last_interest_date,
    first_default_date
FROM ${loan_profile}
JOIN customers USING (customer_id)
JOIN ${loan_balances} USING (loan_id)
JOIN ${delinquency_profile} USING (loan_id)
JOIN ${last_payment_dates} USING (loan_id)
LEFT JOIN ${aging_buckets} USING (loan_id)
LEFT JOIN ${monthly_dues_wide} USING (loan_id)
WHERE (SELECT gate_open FROM ${run_context})
