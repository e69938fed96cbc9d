-- What each loan loses and keeps when platform B's record prevails.
-- uses: precedence_verdicts
SELECT loan_id, count(*) FILTER (dropped) AS dropped_count,
       count(*) FILTER (dropped AND is_first_nsf) AS dropped_first_count,
       ifnull(sum(amount) FILTER (dropped), 0) AS dropped_amount,
       count(*) FILTER (NOT dropped) AS kept_count,
       count(*) FILTER (NOT dropped AND is_first_nsf) AS kept_first_count,
       max(posted_date) FILTER (dropped) AS last_dropped_date,
       min(posted_date) FILTER (NOT dropped) AS first_kept_date
FROM precedence_verdicts
GROUP BY loan_id
HAVING bool_or(dropped)
