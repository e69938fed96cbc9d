-- Moves between stages from one month end to the next.
-- uses: month_end_loan_book
SELECT *, loan_count / sum(loan_count) OVER origin AS roll_rate,
       balance / nullif(sum(balance) OVER origin, 0) AS balance_roll_rate
FROM (
    SELECT earlier.month_end, earlier.stage AS from_stage,
           ifnull(later.stage, 'missing') AS to_stage, count(*) AS loan_count,
           CAST(ifnull(sum(earlier.outstanding_balance), 0) AS DECIMAL(28, 2)) AS balance
    FROM month_end_loan_book AS earlier
    LEFT JOIN month_end_loan_book AS later
      ON later.loan_id = earlier.loan_id AND later.month_end = last_day(earlier.month_end + 1)
    WHERE earlier.month_end < DATE '2026-02-28'
      AND earlier.stage NOT IN ('closed', 'settled', 'writtenoff')
    GROUP BY ALL
)
WINDOW origin AS (PARTITION BY month_end, from_stage)
