-- The movements of the provision between consecutive month ends.
-- uses: month_end_loan_book
WITH live AS (
    SELECT loan_id, month_end, CAST(ifnull(outstanding_balance, 0) AS DECIMAL(22, 2)) AS balance,
           ifnull(TRY_CAST(provision_rate AS DECIMAL(12, 8)), 0) AS rate,
           round(balance * rate, 2) AS provision
    FROM month_end_loan_book
    WHERE stage NOT IN ('closed', 'settled', 'writtenoff')
)
SELECT month_end,
       ifnull(sum(earlier.provision), 0) AS opening,
       ifnull(sum(later.provision) FILTER (earlier.provision IS NULL), 0) AS new_loans,
       ifnull(sum(round(later.balance * earlier.rate, 2) - earlier.provision), 0) AS balance_change,
       ifnull(sum(later.provision - round(later.balance * earlier.rate, 2)), 0) AS rate_change,
       ifnull(sum(-earlier.provision) FILTER (stage = 'writtenoff'), 0) AS written_off,
       ifnull(sum(-earlier.provision)
                  FILTER (later.provision IS NULL AND stage IS DISTINCT FROM 'writtenoff'), 0)
           AS released,
       ifnull(sum(later.provision), 0) AS closing
FROM (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM live) AS earlier
FULL JOIN live AS later USING (loan_id, month_end)
LEFT JOIN month_end_loan_book USING (loan_id, month_end)
WHERE month_end BETWEEN DATE '2024-02-01' AND DATE '2026-02-28'
GROUP BY month_end
