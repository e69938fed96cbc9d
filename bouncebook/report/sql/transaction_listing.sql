-- The transactions ranked by platform B id.
-- uses: identified_transactions
SELECT rank() OVER (ORDER BY b_transaction_id) AS sort_rank, b_transaction_id, a_transaction_id,
       transaction_id, loan_id, posted_date, amount, pymt_type
FROM identified_transactions
ORDER BY sort_rank
