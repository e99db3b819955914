SELECT
    loan_id,
    max(paid_date) FILTER (pays_principal) AS principal_date,
    max(paid_date) FILTER (pays_interest) AS interest_date
FROM ${payment_sorts}
GROUP BY loan_id
HAVING bool_or(pays_principal OR pays_interest)
