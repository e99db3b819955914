SELECT
    loan_id,
    max(principal) FILTER (band_id = 1) AS aged_30,
    max(principal) FILTER (band_id = 2) AS aged_60,
    max(principal) FILTER (band_id = 3) AS aged_90,
    max(principal) FILTER (band_id = 4) AS aged_over_90
FROM ${aging_by_band}
GROUP BY loan_id
