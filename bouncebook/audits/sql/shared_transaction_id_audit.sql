-- The ids with several report rows, and the value that they add.
-- uses: report
SELECT transaction_id, report_rows, count(*) FILTER (NOT is_nsf) AS payment_rows,
       count(*) FILTER (nsf_source = 'A') AS a_rows, count(*) FILTER (nsf_source = 'B') AS b_rows,
       count(DISTINCT loan_id) AS loan_count,
       reported_amount - ifnull(sum(amount), 0) AS excess_amount
FROM transaction_cure_status
JOIN (
    SELECT transaction_id, count(*) AS report_rows, ifnull(sum(amount), 0) AS reported_amount
    FROM report
    GROUP BY ALL
) USING (transaction_id)
WHERE report_rows > 1
GROUP BY transaction_id, report_rows, reported_amount
