WITH late AS (
    SELECT
        loan_id,
        installment_no,
        (${as_of} - payable_date)::INTEGER AS days_late,
        (principal_current + principal_late + principal_overdue + principal_not_due)::DECIMAL(18, 2)
            AS principal
    FROM installments
)
SELECT
    *,
    least((days_late + 29) // 30, 4)::INTEGER AS band_id,
    ['VDO30', 'VDO60', 'VDO90', 'VDOM90'][band_id] AS label
FROM late
WHERE days_late > 0
