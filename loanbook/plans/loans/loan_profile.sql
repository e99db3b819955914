SELECT
    l.loan_id,
    l.customer_id,
    l.branch_id,
    l.start_date,
    CASE l.product_id WHEN 1007 THEN 'L24' WHEN 1008 THEN 'L25' ELSE l.product_id::VARCHAR END
        AS product_code,
    CASE upper(l.status) WHEN 'P' THEN '0002' WHEN 'C' THEN '0008' ELSE '0001' END
        AS account_status,
    (l.maturity_date - l.start_date)::INTEGER AS term_days,
    upper(f.description) AS frequency_label,
    round(l.fixed_rate, 2)::DECIMAL(12, 2) AS rate,
    c.credit_line_id,
    coalesce(c.authorized, l.amount) AS credit_limit,
    coalesce(c.available, 0)::DECIMAL(12, 2) AS available_credit
FROM loans l
JOIN products p ON p.product_id = l.product_id
JOIN frequencies f ON f.frequency_id = upper(l.frequency_id)
LEFT JOIN credit_lines c ON c.credit_line_id = l.credit_line_id
