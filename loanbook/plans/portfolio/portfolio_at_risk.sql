WITH totals AS (
    SELECT
        product_id,
        count(*) AS loans,
        sum(balance)::DECIMAL(18, 2) AS principal_balance,
        sum(if(days_past_due > 30, balance, 0))::DECIMAL(18, 2) AS at_risk_30,
        sum(if(days_past_due > 60, balance, 0))::DECIMAL(18, 2) AS at_risk_60,
        sum(if(days_past_due > 90, balance, 0))::DECIMAL(18, 2) AS at_risk_90
    FROM (SELECT *, coalesce(principal_balance, 0) AS balance FROM ${open_loan_figures})
    GROUP BY product_id
)
SELECT
    *,
    at_risk_30::DOUBLE / nullif(principal_balance, 0) AS share_30,
    at_risk_60::DOUBLE / nullif(principal_balance, 0) AS share_60,
    at_risk_90::DOUBLE / nullif(principal_balance, 0) AS share_90
FROM totals
