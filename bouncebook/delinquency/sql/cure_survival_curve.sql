-- The Kaplan-Meier share of bounces still open.
-- uses: nsf_events
WITH watched AS (
    SELECT nsf_source, CAST(year(posted_date) AS INTEGER) AS calendar_year,
           ifnull(resolved_date < TIMESTAMP '2026-03-01', false) AS cured,
           CAST(greatest(if(cured, CAST(resolved_date AS DATE), DATE '2026-02-28') - posted_date, 0)
                AS INTEGER) AS duration
    FROM nsf_events
    WHERE posted_date <= DATE '2026-02-28'
)
SELECT *,
       product(1 - cured_count / at_risk) OVER (
           PARTITION BY nsf_source, calendar_year ORDER BY days_since_nsf
       ) AS still_open
FROM (
    SELECT nsf_source, calendar_year, days_since_nsf,
           count(*) FILTER (duration >= days_since_nsf) AS at_risk,
           count(*) FILTER (duration = days_since_nsf AND cured) AS cured_count,
           count(*) FILTER (duration = days_since_nsf AND NOT cured) AS censored_count
    FROM (SELECT DISTINCT nsf_source, calendar_year, duration AS days_since_nsf FROM watched)
    JOIN watched USING (nsf_source, calendar_year)
    GROUP BY nsf_source, calendar_year, days_since_nsf
)
