-- Bounces and their cures by return reason.
-- uses: nsf_events
SELECT nullif(trim(regexp_replace(wording, '\s+', ' ', 'g')), '') AS reason,
       count(*) AS nsf_count, ifnull(sum(amount), 0) AS nsf_amount,
       count(*) FILTER (days <= 14) AS cured_count, count(*) - count(days) AS open_count,
       avg(days) AS mean_days_to_resolve, cured_count / nsf_count AS cure_rate
FROM (
    SELECT amount, CAST(resolved_date AS DATE) - posted_date AS days,
           regexp_replace(lower(string_split(description, '|')[1]),
                          '\([^()]*\)|[0-9]+', '', 'g') AS wording
    FROM nsf_events
    WHERE posted_date < DATE '2026-03-01' - 14
)
GROUP BY reason
