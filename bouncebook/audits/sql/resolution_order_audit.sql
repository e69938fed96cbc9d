-- Bounces resolved ahead of one from an earlier day.
-- uses: nsf_events
SELECT loan_id, count(*) AS event_count, count(resolved_date) AS resolved_count,
       count(*) FILTER (overtakes) AS out_of_order_count,
       min(posted_date) FILTER (overtakes) AS first_out_of_order_date
FROM (
    SELECT *,
           resolved_date IS NOT NULL AND EXISTS (
               FROM nsf_events
               WHERE loan_id = event.loan_id AND posted_date < event.posted_date
                 AND ifnull(resolved_date, 'infinity') > event.resolved_date
           ) AS overtakes
    FROM nsf_events AS event
    WHERE loan_id IS NOT NULL AND posted_date IS NOT NULL
)
GROUP BY loan_id
HAVING bool_or(overtakes)
