-- The share of each year's first NSFs whose plan has started by each day.
-- uses: plan_coverage
SELECT CAST(day AS INTEGER) AS days_since_nsf, posted_year, plan_category,
       sum(amount) / (
           SELECT nullif(sum(amount), 0) FROM first_nsfs WHERE posted_year = started.posted_year
       ) AS amount_pp_rate,
       count(*) / (
           SELECT nullif(count(transaction_id), 0)
           FROM first_nsfs
           WHERE posted_year = started.posted_year
       ) AS count_pp_rate
FROM range(55) AS axis(day)
LEFT JOIN plan_coverage AS started ON time_to_payment_plan <= day
GROUP BY day, posted_year, plan_category
ORDER BY day
