-- Each platform B event that platform A events with its id stand beside.
-- uses: first_nsf_events
WITH events AS (SELECT DISTINCT * EXCLUDE (is_first_nsf) FROM first_nsf_events)
SELECT b_transaction_id, b.loan_id, b.posted_date, count(*) AS a_events,
       ifnull(sum(a.amount), 0) AS a_amount,
       CAST(ifnull(b.amount, 0) AS DECIMAL(38, 2)) AS b_amount,
       bool_and((a.platform_resolved IS TRUE) = (b.platform_resolved IS TRUE)) AS resolutions_agree
FROM events AS b
JOIN events AS a USING (b_transaction_id)
WHERE b.nsf_source = 'B' AND a.nsf_source = 'A'
GROUP BY b_transaction_id, b.loan_id, b.posted_date, b.amount
