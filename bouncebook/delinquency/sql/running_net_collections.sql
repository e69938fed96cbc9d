-- Payments less reversals per loan and day, with running totals.
-- uses: regular_lines
SELECT *,
       sum(paid_amount - reversed_amount) OVER by_day AS net_to_date,
       sum(paid_amount - reversed_amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)
           AS net_28_days
FROM (
    SELECT loan_id, posted_date,
           CAST(sum(if(is_reversal, 0, debit_amount)) AS DECIMAL(28, 2)) AS paid_amount,
           CAST(sum(if(is_reversal, debit_amount, 0)) AS DECIMAL(28, 2)) AS reversed_amount
    FROM regular_lines
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY loan_id ORDER BY posted_date)
