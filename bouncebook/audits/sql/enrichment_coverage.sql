-- The transactions for which each lookup finds nothing.
-- uses: identified_transactions
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month_start, pymt_type,
       count(*) AS row_count,
       count(*) - count(transaction_id) AS no_id,
       count(*) FILTER (NOT EXISTS (FROM loans WHERE loan_guid = loan_id)) AS no_loan,
       count(*) FILTER (NOT EXISTS (
           FROM loans JOIN merchants ON guid = merchant_guid WHERE loan_guid = loan_id
       )) AS no_merchant,
       count(*) FILTER (NOT EXISTS (FROM loan_risk WHERE loan_guid = loan_id)) AS no_risk,
       count(*) FILTER (NOT EXISTS (
           FROM loan_snapshots
           WHERE loan_guid = loan_id
             AND posted_date BETWEEN dbt_valid_from AND ifnull(dbt_valid_to, 'infinity')
       )) AS no_version,
       count(*) FILTER (NOT EXISTS (
           FROM portfolio_snapshots WHERE as_of_date BETWEEN posted_date AND posted_date + 6
       )) AS no_portfolio
FROM identified_transactions
GROUP BY month_start, pymt_type
