SELECT loan_id, coalesce(COLUMNS('due_m.*'), 0)::DECIMAL(18, 2) AS "\0"
FROM (
    SELECT loan_id, printf('due_m%02d', month_no) AS heading, principal + interest AS due
    FROM ${monthly_dues}
)
PIVOT (
    sum(due) FOR heading IN (
        'due_m00', 'due_m01', 'due_m02', 'due_m03', 'due_m04', 'due_m05', 'due_m06',
        'due_m07', 'due_m08', 'due_m09', 'due_m10', 'due_m11', 'due_m12', 'due_m13',
        'due_m14', 'due_m15', 'due_m16', 'due_m17', 'due_m18'
    )
)
