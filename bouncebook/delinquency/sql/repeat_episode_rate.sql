-- Cured episodes that another followed within each horizon.
-- uses: delinquency_episodes
SELECT horizon_days, CAST(date_trunc('quarter', cured.cured_date) AS DATE) AS cure_quarter,
       count(*) AS cured_count,
       count(*) FILTER (later.start_date <= cured.cured_date + horizon_days) AS relapsed_count,
       relapsed_count / cured_count AS relapse_rate
FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM delinquency_episodes) AS cured
LEFT JOIN delinquency_episodes AS later
  ON later.loan_id = cured.loan_id AND later.episode_number = cured.episode_number + 1
WHERE cured.cured_date + horizon_days < DATE '2026-03-01'
GROUP BY horizon_days, cure_quarter
