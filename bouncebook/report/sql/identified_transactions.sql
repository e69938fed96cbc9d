-- The transactions with the id that spans platforms.
-- uses: loan_transactions
SELECT *, ifnull(b_transaction_id, a_transaction_id) AS transaction_id FROM loan_transactions
