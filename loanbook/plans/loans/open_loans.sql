-- The loans that are neither paid, written off nor cancelled.
SELECT * FROM loans WHERE upper(status) NOT IN ('P', 'K', 'C')
