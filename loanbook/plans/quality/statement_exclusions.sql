SELECT
    loan_id,
    CASE
        WHEN l.loan_id IS NULL THEN 'unknown_loan'
        WHEN NOT has_product THEN 'unknown_product'
        WHEN NOT has_frequency THEN 'unknown_frequency'
        WHEN NOT has_customer THEN 'unknown_customer'
    END AS reason,
    count(movement_id) AS movements,
    max(op_date) AS last_op_date
FROM ${loan_links} l
FULL JOIN movements USING (loan_id)
WHERE loan_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
