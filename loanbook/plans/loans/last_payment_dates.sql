SELECT
    loan_id,
    coalesce(max(paid_date) FILTER (pays_principal), start_date) AS last_principal_date,
    coalesce(
        CASE WHEN bool_or(pays_principal) THEN max(paid_date) FILTER (pays_interest) END, start_date
    ) AS last_interest_date
FROM loans
LEFT JOIN ${payment_sorts} USING (loan_id)
GROUP BY loan_id, start_date
