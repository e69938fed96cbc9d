-- Each loan's latest-starting version.
-- uses: loan_versions
SELECT DISTINCT ON (loan_id)
       loan_id, dbt_valid_from, state, account_status, dpd, arrears_balance, outstanding_balance
FROM loan_versions
ORDER BY dbt_valid_from DESC, dbt_updated_at DESC NULLS FIRST, state, account_status, dpd,
         arrears_balance, outstanding_balance
