-- Each loan-day of a transaction with every version in force on it.
-- uses: identified_transactions, loan_versions
SELECT posting.loan_id, posted_date, dbt_updated_at, dbt_valid_from,
       struct_pack(
           dpd, account_status, total_nsfs, provision_rate, arrears_balance, outstanding_balance,
           outstanding_principal := principal_balance,
           percentage_paid := 1 - CAST(principal_balance AS DOUBLE) / nullif(new_cash, 0),
           fico := beacon_score,
           loan_age_days := CAST(posted_date - CAST(loan_deposited_at AS DATE) AS INTEGER)
       ) AS loan_state
FROM (SELECT DISTINCT loan_id, posted_date FROM identified_transactions) AS posting
LEFT JOIN loan_versions AS version
  ON version.loan_id = posting.loan_id
 AND posted_date BETWEEN dbt_valid_from AND ifnull(dbt_valid_to, 'infinity')
