SELECT
    movement_id,
    loan_id,
    row_number() OVER so_far AS entry_no,
    (sum(coalesce(amount, 0)) OVER so_far)::DECIMAL(18, 2) AS balance
FROM movements
WHERE loan_id IS NOT NULL
WINDOW so_far AS (PARTITION BY loan_id ORDER BY movement_id)
