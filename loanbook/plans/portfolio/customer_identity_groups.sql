WITH RECURSIVE cleaned AS (
    SELECT
        customer_id,
        nullif(nullif(upper(trim(tax_id, ' ')), ''), 'UNKNOWN') AS tax,
        nullif(nullif(upper(trim(national_id, ' ')), ''), 'UNKNOWN') AS citizen
    FROM customers
),
links AS (
    SELECT a.customer_id AS member, b.customer_id AS neighbour
    FROM cleaned a
    JOIN cleaned b ON a.tax = b.tax OR a.citizen = b.citizen
),
reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, neighbour FROM reached JOIN links USING (member)
),
debts AS (
    SELECT customer_id AS member, sum(principal_balance) AS debt
    FROM ${open_loan_figures}
    GROUP BY customer_id
)
SELECT
    customer_id,
    min(member) AS group_id,
    count(*) AS group_size,
    coalesce(sum(debt), 0)::DECIMAL(18, 2) AS group_principal
FROM reached
LEFT JOIN debts USING (member)
GROUP BY customer_id
