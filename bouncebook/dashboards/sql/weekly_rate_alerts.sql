-- Each industry's weekly first NSFs against its twelve weeks before.
-- uses: report
WITH weeks AS (
    SELECT industry, CAST(date_trunc('week', posted_date) AS DATE) AS week_monday,
           count(*) AS total_count, count(*) FILTER (first_nsf) AS nsf_count
    FROM report
    WHERE NOT is_nsf OR first_nsf
    GROUP BY ALL
)
SELECT *,
       total_count * baseline_rate + 3 * sqrt(total_count * baseline_rate * (1 - baseline_rate))
           AS alert_limit,
       ifnull(baseline_rate > 0 AND nsf_count - alert_limit > 0.000001, false) AS is_alert
FROM (
    SELECT *,
           (SELECT sum(nsf_count) / sum(total_count)
            FROM weeks
            WHERE industry IS NOT DISTINCT FROM this.industry
              AND week_monday BETWEEN this.week_monday - 84 AND this.week_monday - 7
           ) AS baseline_rate
    FROM weeks AS this
)
