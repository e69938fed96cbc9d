-- The preferred report row of each transaction id; ties go to the least row.
-- uses: report
SELECT DISTINCT ON (transaction_id) *, count(*) OVER (PARTITION BY transaction_id) AS report_rows
FROM report AS whole_row
WHERE transaction_id IS NOT NULL
ORDER BY first_nsf IS NOT TRUE, NOT is_nsf, whole_row
