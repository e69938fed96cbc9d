-- The reversed share of each week's ledger value.
-- uses: regular_lines
SELECT strftime(posted_date, '%G') AS posted_year,
       CAST(strftime(posted_date, '%V') AS INTEGER) AS posted_week,
       CAST(sum(if(is_reversal, 0, debit_amount)) AS DECIMAL(28, 2)) AS payment_amount,
       CAST(sum(if(is_reversal, debit_amount, 0)) AS DECIMAL(28, 2)) AS reversal_amount,
       reversal_amount / sum(debit_amount) AS reversal_rate
FROM regular_lines
WHERE posted_date >= DATE '2024-01-01'
GROUP BY posted_year, posted_week
