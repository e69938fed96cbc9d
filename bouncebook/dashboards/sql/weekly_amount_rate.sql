-- The bounced share of each week's value.
-- uses: report
SELECT posted_year, posted_week, paid AS payment_amount, bounced AS nsf_amount,
       paid + bounced AS total_amount, bounced / nullif(paid + bounced, 0) AS nsf_amount_rate,
       week_start
FROM (
    SELECT posted_year, posted_week, min(posted_date) AS week_start,
           sum(if(is_nsf, 0, amount)) AS paid, sum(if(is_nsf, amount, 0)) AS bounced
    FROM report
    GROUP BY ALL
)
