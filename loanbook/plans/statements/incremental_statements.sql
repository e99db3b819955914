SELECT *
FROM ${all_statements@business_date}
WHERE loan_id IN (SELECT loan_id FROM ${changed_loans})
