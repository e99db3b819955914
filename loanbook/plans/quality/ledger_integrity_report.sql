WITH linked AS ${loan_links},
checks (rule_name, broken) AS (
    SELECT 'loan_customer', NOT has_customer FROM linked
    UNION ALL
    SELECT 'loan_product', NOT has_product FROM linked
    UNION ALL
    SELECT 'loan_frequency', NOT has_frequency FROM linked
    UNION ALL
    SELECT
        'loan_credit_line',
        credit_line_id IS NOT NULL
            AND credit_line_id NOT IN (SELECT credit_line_id FROM credit_lines)
    FROM loans
    UNION ALL
    SELECT 'loan_dates', (maturity_date >= start_date) IS NOT TRUE FROM loans
    UNION ALL
    SELECT
        'loan_balances',
        loan_id NOT IN (
            SELECT loan_id FROM loans WHERE COLUMNS('^(principal|interest|penalty)_') >= 0
        )
    FROM loans
    UNION ALL
    SELECT 'loan_schedule', loan_id NOT IN (SELECT loan_id FROM installments) FROM loans
    UNION ALL
    SELECT 'installment_loan', (loan_id IN (SELECT loan_id FROM loans)) IS NOT TRUE
    FROM installments
    UNION ALL
    SELECT 'payment_loan', (loan_id IN (SELECT loan_id FROM loans)) IS NOT TRUE FROM payments
    UNION ALL
    SELECT 'movement_loan', (loan_id IN (SELECT loan_id FROM loans)) IS NOT TRUE FROM movements
)
SELECT rule_name, count(broken) AS checked, count(*) FILTER (broken) AS violations
FROM unnest([
    'loan_customer', 'loan_product', 'loan_frequency', 'loan_credit_line', 'loan_dates',
    'loan_balances', 'loan_schedule', 'installment_loan', 'payment_loan', 'movement_loan'
]) AS rules (rule_name)
LEFT JOIN checks USING (rule_name)
GROUP BY rule_name
