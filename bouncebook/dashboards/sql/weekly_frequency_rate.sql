-- The share of each week's attempts that opened an episode.
-- uses: report
SELECT posted_year, posted_week,
       count(*) FILTER (NOT is_nsf) AS payment_count,
       count(*) FILTER (first_nsf) AS nsf_count,
       count(*) FILTER (NOT is_nsf OR first_nsf) AS total_count,
       avg(CAST(is_nsf AS INTEGER)) FILTER (NOT is_nsf OR first_nsf) AS nsf_frequency_rate,
       min(posted_date) AS week_start
FROM report
GROUP BY ALL
