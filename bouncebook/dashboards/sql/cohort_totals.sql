-- The amount and number of each year's mature bounces.
-- uses: mature_bounces
SELECT posted_year, sum(amount) AS cohort_amount, count(*) AS cohort_count
FROM mature_bounces
GROUP BY ALL
