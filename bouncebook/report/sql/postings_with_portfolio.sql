-- Each transaction with the farthest portfolio snapshot within a week of its own day.
-- uses: identified_transactions
SELECT posted_date, transaction_id, loan_id, as_of_date, portfolio_outstanding
FROM identified_transactions
LEFT JOIN (
    SELECT DISTINCT ON (posted_date)
           posted_date, as_of_date, total_outstanding_balance AS portfolio_outstanding
    FROM identified_transactions
    JOIN portfolio_snapshots ON as_of_date BETWEEN posted_date AND posted_date + 6
    ORDER BY as_of_date DESC, portfolio_outstanding DESC NULLS LAST
) USING (posted_date)
