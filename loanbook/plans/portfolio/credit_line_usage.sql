SELECT
    credit_line_id,
    count(loan_id) AS open_loans,
    coalesce(sum(principal_balance), 0)::DECIMAL(18, 2) AS drawn,
    CASE WHEN authorized > 0 THEN drawn::DOUBLE / authorized END AS utilization,
    drawn > authorized AS over_limit,
    (authorized - drawn - available)::DECIMAL(18, 2) AS availability_gap
FROM credit_lines
LEFT JOIN ${open_loan_figures} USING (credit_line_id)
GROUP BY credit_line_id, authorized, available
