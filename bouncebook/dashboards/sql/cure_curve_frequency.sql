-- The cured share of the first NSFs of October to January, over 45 days.
-- uses: report
SELECT CAST(day AS INTEGER) AS days_since_nsf, posted_year,
       sum(if(resolved, amount, 0)) / nullif(cohort_amount, 0) AS amount_cure_rate,
       count(*) FILTER (resolved) / cohort_count AS count_cure_rate
FROM (
    SELECT *, sum(amount) OVER cohort AS cohort_amount, count(*) OVER cohort AS cohort_count
    FROM report
    WHERE first_nsf AND posted_month IN (1, 10, 11, 12) AND posted_date < DATE '2026-03-01' - 45
    WINDOW cohort AS (PARTITION BY posted_year)
)
RIGHT JOIN generate_series(1, 45) AS axis(day) ON time_to_cure <= day
GROUP BY day, posted_year, cohort_amount, cohort_count
ORDER BY day
