-- The first half-year's bounces in three provinces.
-- uses: report
SELECT * EXCLUDE (a_transaction_id, b_transaction_id)
FROM report
WHERE is_nsf AND province IN ('ON', 'QC', 'BC') AND posted_month BETWEEN 1 AND 6
