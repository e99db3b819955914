-- Each loan's days past due and aged principal.
SELECT loan_id, days_past_due, coalesce(COLUMNS('^aged_.*'), 0) AS "\0"
FROM ${delinquency_profile}
LEFT JOIN ${aging_buckets} USING (loan_id)
