-- One payment per loan and day.
-- uses: regular_lines
SELECT loan_id, posted_date, max(correlation_guid) AS a_transaction_id,
       max(b_transaction_guid) AS b_transaction_id,
       CAST(sum(debit_amount) AS DECIMAL(28, 2)) AS amount
FROM regular_lines
WHERE NOT is_reversal AND posted_date >= DATE '2024-01-01'
GROUP BY ALL
