-- Each month end's provision against the write-offs of the next twelve.
-- uses: month_end_loan_book
WITH followed AS (
    SELECT *, (
        SELECT min(later.month_end) FROM month_end_loan_book later
        WHERE later.loan_id = book.loan_id AND later.stage = 'writtenoff'
          AND date_diff('month', book.month_end, later.month_end) BETWEEN 1 AND 12
    ) AS written_off
    FROM month_end_loan_book book
    WHERE month_end <= DATE '2025-02-28' AND stage NOT IN ('closed', 'settled', 'writtenoff')
), judged AS (
    SELECT *, (
        SELECT arg_max(later.outstanding_balance, later.month_end) FROM month_end_loan_book later
        WHERE later.loan_id = followed.loan_id AND later.outstanding_balance > 0
          AND later.month_end >= followed.month_end AND later.month_end < written_off
    ) AS lost
    FROM followed
)
SELECT month_end, stage, count(*) AS loan_count, count(written_off) AS writeoff_count,
       CAST(ifnull(sum(outstanding_balance), 0) AS DECIMAL(28, 2)) AS balance,
       ifnull(sum(outstanding_balance * provision_rate) FILTER (isfinite(provision_rate)), 0)
           AS provision,
       CAST(ifnull(sum(lost), 0) AS DECIMAL(28, 2)) AS loss, provision / nullif(loss, 0) AS coverage
FROM judged
GROUP BY month_end, stage
