-- Each loan's bounces, grouped under the latest episode start on or before them.
-- uses: first_nsf_events
SELECT loan_id, start_date,
       CAST(rank() OVER (PARTITION BY loan_id ORDER BY start_date) AS INTEGER) AS episode_number,
       count(*) AS nsf_count, ifnull(sum(amount), 0) AS nsf_amount,
       max(posted_date) AS last_nsf_date,
       CASE WHEN count(resolved_date) = count(*) THEN CAST(max(resolved_date) AS DATE) END
           AS cured_date
FROM (
    SELECT DISTINCT * EXCLUDE (is_first_nsf),
           (SELECT max(posted_date)
            FROM first_nsf_events
            WHERE is_first_nsf AND loan_id = event.loan_id AND posted_date <= event.posted_date
           ) AS start_date
    FROM first_nsf_events AS event
)
WHERE start_date IS NOT NULL
GROUP BY loan_id, start_date
