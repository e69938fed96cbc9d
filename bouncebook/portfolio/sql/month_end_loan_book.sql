-- Each loan's prevailing version at each month end.
-- uses: loan_versions
SELECT DISTINCT ON (loan_id, month_end)
       loan_id, month_end, state, dpd, outstanding_balance, provision_rate,
       CASE WHEN state IN ('closed', 'settled', 'writtenoff') THEN state
            WHEN dpd <= 2 THEN 'current'
            WHEN dpd <= 30 THEN '3-30'
            WHEN dpd <= 60 THEN '31-60'
            WHEN dpd <= 90 THEN '61-90'
            WHEN dpd > 90 THEN 'over 90'
            ELSE 'unknown' END AS stage
FROM loan_versions
JOIN (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS months(month)
) ON month_end BETWEEN dbt_valid_from AND ifnull(dbt_valid_to, 'infinity')
ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC, state, dpd, outstanding_balance,
         provision_rate
