WITH schedule AS (
    SELECT
        loan_id,
        payable_date,
        scheduled_principal,
        sum(scheduled_principal) OVER (PARTITION BY loan_id ORDER BY payable_date) AS cumulative
    FROM installments
    WHERE scheduled_principal > 0 AND payable_date IS NOT NULL
),
paid_by AS (
    SELECT loan_id, month_end, coalesce(sum(paid) FILTER (paid_date <= month_end), 0) AS paid
    FROM (
        SELECT *, last_day(DATE '2022-01-01' + to_months(unnest(range(29)))) AS month_end FROM loans
    )
    LEFT JOIN ${principal_paid} USING (loan_id)
    WHERE month_end >= start_date AND upper(status) IS DISTINCT FROM 'C'
    GROUP BY loan_id, month_end
)
SELECT
    loan_id,
    month_end,
    (sum(scheduled_principal) - paid)::DECIMAL(18, 2) AS balance,
    greatest(sum(if(payable_date < month_end, scheduled_principal, 0)) - paid, 0)::DECIMAL(18, 2)
        AS arrears,
    coalesce(
        month_end - min(payable_date) FILTER (payable_date < month_end AND cumulative > paid), 0
    )::INTEGER AS days_late,
    least((days_late + 29) // 30, 4)::INTEGER AS band_id
FROM paid_by
JOIN schedule USING (loan_id)
GROUP BY loan_id, month_end, paid
HAVING balance > 0
