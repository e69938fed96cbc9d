-- The report rows that open an episode.
-- uses: report
SELECT loan_id, transaction_id, posted_year, posted_week, posted_date, amount, resolved,
       resolved_date
FROM report
WHERE first_nsf
