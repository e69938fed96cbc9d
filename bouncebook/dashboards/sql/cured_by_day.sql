-- The amount and number of each year's mature bounces cured by each day.
-- uses: mature_bounces
SELECT CAST(day AS INTEGER) AS days_since_nsf, posted_year,
       sum(if(resolved, amount, 0)) AS cured_amount, count(*) FILTER (resolved) AS cured_count
FROM mature_bounces
JOIN generate_series(1, 30) AS axis(day) ON time_to_cure <= day
GROUP BY ALL
