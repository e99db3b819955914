SELECT
    date_trunc('month', start_date)::DATE AS cohort,
    months_on_book::INTEGER AS months_on_book,
    count(*) AS loans,
    count(*) FILTER (
        first_default_date BETWEEN start_date AND ${as_of}
        AND date_diff('month', start_date, first_default_date) <= months_on_book
    ) AS defaulted,
    defaulted / count(*) AS default_rate
FROM (
    SELECT *, unnest(range(date_diff('month', start_date, ${as_of}) + 1)) AS months_on_book
    FROM loans
    WHERE start_date <= ${as_of} AND upper(status) IS DISTINCT FROM 'C'
)
GROUP BY cohort, months_on_book
