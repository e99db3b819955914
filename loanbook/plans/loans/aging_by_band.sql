WITH overdue AS ${overdue_installments},
every_band AS (
    SELECT
        loan_id,
        unnest([1, 2, 3, 4]) AS band_id,
        unnest(['VDO30', 'VDO60', 'VDO90', 'VDOM90']) AS label
    FROM (SELECT DISTINCT loan_id FROM overdue)
)
SELECT
    loan_id,
    band_id,
    label,
    count(installment_no) AS installments,
    round(coalesce(sum(principal), 0))::DECIMAL(18, 2) AS principal
FROM every_band
LEFT JOIN overdue USING (loan_id, band_id, label)
GROUP BY loan_id, band_id, label
