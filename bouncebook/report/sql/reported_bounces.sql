-- The flagged events of the reporting period.
-- uses: first_nsf_events
SELECT *, 'NSF' AS pymt_type FROM first_nsf_events WHERE posted_date >= DATE '2024-01-01'
