SELECT row_number() OVER (ORDER BY loan_id, section, bucket_no) AS line_no, *
FROM (
    SELECT loan_id, 'dues' AS section, month_no AS bucket_no, principal, interest
    FROM ${monthly_dues}
    UNION ALL
    SELECT loan_id, 'aging', band_id, principal, NULL
    FROM ${aging_by_band}
)
