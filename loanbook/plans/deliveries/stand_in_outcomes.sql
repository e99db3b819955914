-- How a delivery of each loan to the stand-in partner is recorded.
SELECT
    loan_id,
    [504, 500, 400, 503, 201, 200, 200][answer] AS status_code,
    [
        'Timeout Error', 'Task Exception', 'Bad Request', 'Service Unavailable',
        'Created', 'OK', 'OK'
    ][answer] AS reason,
    status_code < 400 AS ok
FROM (SELECT loan_id, (loan_id % 7 + 7) % 7 + 1 AS answer FROM loans)
