-- The bounces that have been followed for 30 days.
-- uses: report
FROM report WHERE is_nsf AND posted_date < DATE '2026-03-01' - 30
