-- The distinct ledger lines by month and status.
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month_start,
       CASE WHEN posted_at IS NULL THEN 'no time'
            WHEN loan_guid IS NULL AND correlation_id IS NULL THEN 'no loan'
            WHEN debit_amount IS NULL THEN 'no amount'
            WHEN correlation_guid IS NULL AND b_transaction_guid IS NULL THEN 'no id'
            ELSE 'accepted' END AS status,
       count(*) AS line_count, CAST(ifnull(sum(debit_amount), 0) AS DECIMAL(28, 2)) AS amount
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ledger)
GROUP BY ALL
