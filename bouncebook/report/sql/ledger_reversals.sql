-- The reversals since the start of the event history.
-- uses: regular_lines
SELECT money_transfer_id, loan_id, correlation_guid AS a_transaction_id,
       b_transaction_guid AS b_transaction_id, posted_date, debit_amount
FROM regular_lines
WHERE is_reversal AND posted_date >= DATE '2023-01-01'
