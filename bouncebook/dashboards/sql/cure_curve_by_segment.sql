-- Dense cure curves of first NSFs by year, platform and score band.
-- uses: mature_bounces
SELECT posted_year, nsf_source, fico_bucket, CAST(day AS INTEGER) AS days_since_nsf,
       count(*) AS cohort_count,
       count(*) FILTER (resolved AND time_to_cure <= day) / count(*) AS count_cure_rate,
       ifnull(sum(amount) FILTER (resolved AND time_to_cure <= day), 0) / nullif(sum(amount), 0)
           AS amount_cure_rate
FROM (SELECT *, unnest(generate_series(1, 30)) AS day FROM mature_bounces WHERE first_nsf)
GROUP BY posted_year, nsf_source, fico_bucket, day
