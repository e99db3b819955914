SELECT
    CASE grouping(branch_id, product_id)
        WHEN 0 THEN 'branch_product' WHEN 1 THEN 'branch' ELSE 'total'
    END AS grain,
    branch_id,
    product_id,
    count(*) AS loans,
    coalesce(sum(COLUMNS('^(?:principal_balance|aged_.*)')), 0)::DECIMAL(18, 2) AS "\0"
FROM ${open_loan_figures}
LEFT JOIN ${aging_buckets} USING (loan_id)
GROUP BY GROUPING SETS ((branch_id, product_id), (branch_id), ())
HAVING count(*) > 0
