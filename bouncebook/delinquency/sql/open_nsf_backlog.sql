-- The bounces open on each day.
-- uses: nsf_events
SELECT backlog_date, nsf_source,
       count(*) FILTER (posted_date = backlog_date) AS new_count,
       count(*) FILTER (is_open) AS open_count,
       ifnull(sum(amount) FILTER (is_open), 0) AS open_amount,
       count(*) FILTER (is_open AND backlog_date - posted_date > 14) AS overdue_count
FROM (
    SELECT *,
           posted_date <= backlog_date
               AND ifnull(CAST(resolved_date AS DATE) > backlog_date, true) AS is_open
    FROM (
        SELECT CAST(day AS DATE) AS backlog_date, unnest(['A', 'B']) AS nsf_source
        FROM generate_series(DATE '2024-01-01', DATE '2026-02-28', INTERVAL 1 DAY) AS days(day)
    )
    LEFT JOIN nsf_events USING (nsf_source)
)
GROUP BY backlog_date, nsf_source
