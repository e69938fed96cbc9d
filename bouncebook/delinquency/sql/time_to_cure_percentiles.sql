-- Exact percentiles of the days to resolve a bounce.
-- uses: nsf_events
SELECT month_start, nsf_source, len(times) AS resolved_count, list_avg(times) AS mean_days,
       times[(len(times) * 50 + 99) // 100] AS p50_days,
       times[(len(times) * 90 + 99) // 100] AS p90_days,
       times[(len(times) * 99 + 99) // 100] AS p99_days,
       times[-1] AS max_days
FROM (
    SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month_start, nsf_source,
           list_sort(list(CAST(CAST(resolved_date AS DATE) - posted_date AS INTEGER))) AS times
    FROM nsf_events
    WHERE posted_date IS NOT NULL AND resolved_date IS NOT NULL
    GROUP BY ALL
)
