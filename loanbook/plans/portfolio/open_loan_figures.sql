-- Each open loan with its balances and days past due.
SELECT b.*, customer_id, product_id, branch_id, credit_line_id, days_past_due
FROM ${open_loans}
JOIN ${loan_balances} b USING (loan_id)
JOIN ${delinquency_profile} USING (loan_id)
