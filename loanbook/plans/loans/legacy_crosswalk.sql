WITH matches AS (
    SELECT DISTINCT loan_id, upper(legacy_loan_id) AS legacy_id
    FROM migration_xref
    WHERE kind = 'loan_xref'
        AND upper(legacy_loan_id) IN (
            SELECT upper(legacy_loan_id) FROM migration_xref WHERE kind = 'legacy_loan'
        )
)
SELECT
    l.loan_id,
    CASE WHEN count(legacy_id) = 1 THEN min(legacy_id) END AS legacy_loan_id,
    count(legacy_id) AS legacy_matches,
    EXISTS (
        FROM migration_xref x WHERE x.kind = 'customer_xref' AND x.customer_id = l.customer_id
    ) AS customer_migrated
FROM loans l
LEFT JOIN matches m ON m.loan_id = l.loan_id
GROUP BY l.loan_id, l.customer_id
