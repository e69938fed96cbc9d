-- Write-offs within a year of each loan's earliest bounce.
-- uses: nsf_events
SELECT CAST(year(posted_date) AS INTEGER) AS calendar_year, cure_outcome, count(*) AS loan_count,
       count(*) FILTER (EXISTS (
           FROM loan_snapshots
           WHERE loan_guid = loan_id AND state = 'writtenoff'
             AND CAST(dbt_valid_from AS DATE) - posted_date BETWEEN 0 AND 365
       )) AS writeoff_count,
       writeoff_count / loan_count AS writeoff_rate
FROM (
    SELECT loan_id, posted_date,
           CASE WHEN bool_or(resolved_date IS NULL) THEN 'not cured'
                WHEN bool_and(CAST(resolved_date AS DATE) - posted_date <= 14) THEN 'in time'
                ELSE 'late' END AS cure_outcome
    FROM nsf_events AS event
    WHERE posted_date = (SELECT min(posted_date) FROM nsf_events WHERE loan_id = event.loan_id)
      AND posted_date < DATE '2025-03-01'
    GROUP BY loan_id, posted_date
)
GROUP BY calendar_year, cure_outcome
