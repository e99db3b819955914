-- Each snapshot but the last month's, with the loan's band a month later; 5 once it is repaid.
WITH snapshots AS ${month_end_arrears}
SELECT a.loan_id, a.month_end, a.balance, a.band_id AS from_band, coalesce(b.band_id, 5) AS to_band
FROM snapshots a
LEFT JOIN snapshots b ON b.loan_id = a.loan_id AND b.month_end = last_day(a.month_end + 1)
WHERE a.month_end <= DATE '2024-04-30'
