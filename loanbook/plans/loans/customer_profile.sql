SELECT customer_id, partner_account, tax_id, national_id, person_ref
FROM customers
WHERE customer_id IN (SELECT customer_id FROM ${loan_profile})
