SELECT
    loan_id,
    count(*) AS payment_lines,
    bool_or(pays_principal) AS has_principal,
    max(paid_date) FILTER (pays_principal) AS principal_date,
    max(paid_date) FILTER (pays_interest) AS interest_date
FROM ${payment_sorts}
GROUP BY loan_id
