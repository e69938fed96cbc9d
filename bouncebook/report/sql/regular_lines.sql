-- The ledger's payments and reversals of scheduled instalments.
SELECT *,
       ifnull(loan_guid, correlation_id) AS loan_id,
       CAST(posted_at AS DATE) AS posted_date,
       transaction_type = 'Reversal' AS is_reversal
FROM ledger
WHERE request_type = 'normal_payments' AND debit_amount > 0 AND posted_at IS NOT NULL
  AND transaction_type IN ('Principal Paid', 'Interest Paid', 'Reversal')
