SELECT
    month_end,
    from_band,
    to_band,
    count(*) AS loans,
    sum(balance)::DECIMAL(18, 2) AS balance,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_band) AS share
FROM ${band_moves}
GROUP BY month_end, from_band, to_band
