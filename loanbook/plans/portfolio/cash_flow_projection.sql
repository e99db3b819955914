WITH totals AS (
    SELECT
        product_id,
        month_no::INTEGER AS month_no,
        (date_trunc('month', ${as_of}) + to_months(month_no))::DATE AS first_day,
        count(month_start) AS loans,
        coalesce(sum(principal), 0)::DECIMAL(18, 2) AS principal,
        coalesce(sum(interest), 0)::DECIMAL(18, 2) AS interest
    FROM (SELECT loan_id, product_id, unnest(range(19)) AS month_no FROM ${open_loans})
    LEFT JOIN ${monthly_dues} USING (loan_id, month_no)
    GROUP BY product_id, month_no
)
SELECT
    product_id,
    month_no,
    first_day AS month_start,
    last_day(first_day) AS month_end,
    loans,
    principal,
    interest,
    (sum(principal + interest) OVER (PARTITION BY product_id ORDER BY month_no))::DECIMAL(18, 2)
        AS cumulative_due
FROM totals
