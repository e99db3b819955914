SELECT *
FROM ${portfolio_statements}
WHERE customer_id = (
    SELECT customer_id
    FROM loans
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    ORDER BY count(*) DESC, customer_id
    LIMIT 1
)
