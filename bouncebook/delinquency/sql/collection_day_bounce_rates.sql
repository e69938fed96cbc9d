-- The bounce rate of attempts by weekday and by day of the month.
-- uses: regular_lines
WITH attempts AS (
    SELECT min(posted_date) AS made_on, CAST(bool_or(is_reversal) AS INTEGER) AS bounced
    FROM regular_lines
    WHERE loan_id IS NOT NULL AND money_transfer_id IS NOT NULL
    GROUP BY loan_id, money_transfer_id
    HAVING made_on >= DATE '2024-01-01'
)
SELECT calendar, CAST(day AS INTEGER) AS day, count(*) AS attempt_count,
       count(*) FILTER (bounced = 1) AS bounced_count, avg(bounced) AS bounce_rate,
       avg(bounced) / (SELECT nullif(avg(bounced), 0) FROM attempts) AS lift
FROM (
    SELECT 'weekday' AS calendar, isodow(made_on) AS day, bounced FROM attempts
    UNION ALL SELECT 'day_of_month', day(made_on), bounced FROM attempts
)
GROUP BY calendar, day
