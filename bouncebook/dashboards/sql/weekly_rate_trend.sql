-- Each week's rate beside pooled and prior-year rates.
-- uses: weekly_amount_rate
WITH weeks AS (
    SELECT *, CAST(date_trunc('week', week_start) AS DATE) AS week_monday FROM weekly_amount_rate
)
SELECT posted_year, posted_week, week_monday, nsf_amount_rate,
       (SELECT sum(nsf_amount) / nullif(sum(total_amount), 0)
        FROM weeks
        WHERE total_amount IS NOT NULL
          AND week_monday BETWEEN this.week_monday - 21 AND this.week_monday) AS four_week_rate,
       (SELECT sum(nsf_amount) / nullif(sum(total_amount), 0)
        FROM weeks
        WHERE total_amount IS NOT NULL
          AND posted_year = this.posted_year AND posted_week <= this.posted_week
       ) AS year_to_date_rate,
       (SELECT nsf_amount_rate
        FROM weeks
        WHERE posted_week = this.posted_week
          AND CAST(posted_year AS INTEGER) + 1 = CAST(this.posted_year AS INTEGER)
       ) AS prior_year_rate
FROM weeks AS this
