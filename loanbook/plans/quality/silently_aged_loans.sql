SELECT
    loan_id,
    today.days_past_due,
    (today.aged_30 - yesterday.aged_30)::DECIMAL(18, 2) AS change_30,
    (today.aged_60 - yesterday.aged_60)::DECIMAL(18, 2) AS change_60,
    (today.aged_90 - yesterday.aged_90)::DECIMAL(18, 2) AS change_90,
    (today.aged_over_90 - yesterday.aged_over_90)::DECIMAL(18, 2) AS change_over_90
FROM ${open_loans} l
JOIN ${arrears_figures} today USING (loan_id)
JOIN ${arrears_figures@day_before} yesterday USING (loan_id)
WHERE today <> yesterday
    AND NOT EXISTS (FROM movements m WHERE m.loan_id = l.loan_id AND op_date = ${as_of})
