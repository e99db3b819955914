WITH unpaid AS (
    SELECT
        *,
        date_diff('month', ${as_of}, due_date)::INTEGER AS month_no,
        due_date - ${as_of} AS days_left,
        principal_current + principal_late + principal_overdue + principal_not_due AS owed,
        interest_accrued + interest_late + interest_overdue + interest_off_book AS accrued
    FROM installments
    WHERE upper(status) <> 'P'
)
SELECT
    loan_id,
    month_no,
    date_trunc('month', min(due_date))::DATE AS month_start,
    sum(if(days_left < 0, owed, scheduled_principal))::DECIMAL(18, 2) AS principal,
    round(
        sum(accrued + if(days_left <= 0, scheduled_interest - accrued_to_date, 0)) * 1.16, 2
    )::DECIMAL(18, 2) AS interest
FROM unpaid
WHERE month_no BETWEEN 0 AND 18
GROUP BY loan_id, month_no
