-- The cured share of all mature bounces, by day and year.
-- uses: cohort_totals, cured_by_day
SELECT CAST(day AS INTEGER) AS days_since_nsf, posted_year,
       cured_amount / nullif(cohort_amount, 0) AS amount_cure_rate,
       cured_count / cohort_count AS count_cure_rate
FROM cured_by_day
JOIN cohort_totals USING (posted_year)
RIGHT JOIN generate_series(1, 30) AS axis(day) ON day = days_since_nsf
ORDER BY day
