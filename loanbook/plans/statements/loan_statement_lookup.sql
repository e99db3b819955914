SELECT *
FROM ${portfolio_statements}
WHERE loan_id IN (SELECT object_key FROM deliveries WHERE status_code BETWEEN 400 AND 499)
