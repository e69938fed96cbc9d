-- Cure rates under six thresholds.
-- uses: transaction_cure_status
SELECT posted_year, first_nsf, threshold_days, count(*) AS nsf_count,
       count(*) FILTER (platform_resolved AND time_to_cure <= threshold_days) AS cured_count,
       cured_count / nsf_count AS count_cure_rate,
       ifnull(sum(amount) FILTER (platform_resolved AND time_to_cure <= threshold_days), 0)
           / nullif(sum(amount), 0) AS amount_cure_rate
FROM (SELECT *, unnest([3, 7, 14, 21, 30, 60]) AS threshold_days FROM transaction_cure_status)
WHERE is_nsf AND posted_date < DATE '2025-12-31'
GROUP BY posted_year, first_nsf, threshold_days
