WITH RECURSIVE chances AS (
    SELECT
        product_id,
        from_band,
        to_band,
        count(*) / sum(count(*)) OVER (PARTITION BY product_id, from_band) AS chance
    FROM ${band_moves}
    JOIN loans USING (loan_id)
    GROUP BY product_id, from_band, to_band
),
projected (product_id, month_no, band_id, expected_loans) AS (
    SELECT product_id, 0, band_id, count(*)::DOUBLE
    FROM ${month_end_arrears}
    JOIN loans USING (loan_id)
    WHERE month_end = DATE '2024-05-31'
    GROUP BY product_id, band_id
    UNION ALL
    SELECT
        p.product_id,
        month_no + 1,
        coalesce(to_band, band_id),
        sum(expected_loans * coalesce(chance, 1))
    FROM projected p
    LEFT JOIN chances c ON c.product_id IS NOT DISTINCT FROM p.product_id AND from_band = band_id
    WHERE month_no < 18
    GROUP BY ALL
)
SELECT product_id, month_no, band_id, sum(expected_loans) AS expected_loans
FROM (
    FROM projected
    UNION ALL
    SELECT product_id, month_no, unnest([0, 1, 2, 3, 4, 5]), 0 FROM projected
)
GROUP BY ALL
