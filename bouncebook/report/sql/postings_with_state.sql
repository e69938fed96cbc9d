-- Each transaction with the newest version of its own loan.
-- uses: posting_version_pairs
SELECT transaction_id, posting.loan_id, posting.posted_date, dbt_updated_at, dbt_valid_from,
       unnest(loan_state)
FROM identified_transactions AS posting
JOIN (
    SELECT DISTINCT ON (loan_id, posted_date) *
    FROM posting_version_pairs
    ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC, loan_state
) AS best ON best.loan_id IS NOT DISTINCT FROM posting.loan_id
         AND best.posted_date = posting.posted_date
