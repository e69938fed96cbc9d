-- The reversed value of each transfer.
-- uses: ledger_reversals
SELECT money_transfer_id, CAST(sum(debit_amount) AS DECIMAL(28, 2)) AS amount,
       count(*) AS line_count, min(posted_date) AS first_posted_date
FROM ledger_reversals
GROUP BY ALL
