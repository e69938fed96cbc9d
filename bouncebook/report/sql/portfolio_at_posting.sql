-- The farthest portfolio snapshot within a week, per transaction id.
-- uses: identified_transactions
SELECT DISTINCT ON (transaction_id)
       transaction_id, as_of_date, total_outstanding_balance AS portfolio_outstanding
FROM identified_transactions
LEFT JOIN portfolio_snapshots ON as_of_date BETWEEN posted_date AND posted_date + 6
WHERE transaction_id IS NOT NULL
ORDER BY as_of_date DESC NULLS FIRST, portfolio_outstanding DESC NULLS LAST
