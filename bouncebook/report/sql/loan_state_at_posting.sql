-- The newest version among all that the rows of a transaction id find.
-- uses: posting_version_pairs
SELECT transaction_id, unnest(loan_state)
FROM (
    SELECT DISTINCT ON (transaction_id) transaction_id, loan_state
    FROM identified_transactions AS posting
    JOIN posting_version_pairs AS pair
      ON pair.loan_id IS NOT DISTINCT FROM posting.loan_id
     AND pair.posted_date = posting.posted_date
    WHERE transaction_id IS NOT NULL
    ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC NULLS LAST, posting.posted_date,
             loan_state
)
