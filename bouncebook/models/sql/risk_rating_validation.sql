-- How well each rating ranks early bounces, from all pairs of loans.
-- uses: nsf_events
WITH rated AS (
    SELECT rating, loan_guid, badness,
           CAST(date_trunc('quarter', loan_deposited_at) AS DATE) AS funding_quarter, EXISTS (
               FROM nsf_events WHERE loan_id = loan_guid
               AND posted_date - CAST(loan_deposited_at AS DATE) BETWEEN 0 AND 180
           ) AS bounced
    FROM loans JOIN (
        SELECT loan_guid, 'risk_group' AS rating, max(risk_group_combined) AS badness
        FROM loan_risk GROUP BY ALL
        UNION ALL
        SELECT loan_guid, 'credit_score', -first(beacon_score ORDER BY dbt_valid_from, beacon_score)
        FROM loan_snapshots WHERE beacon_score > 0 GROUP BY ALL
    ) USING (loan_guid)
    WHERE badness IS NOT NULL
      AND CAST(loan_deposited_at AS DATE) BETWEEN '2023-01-01' AND '2025-08-31'
), cohorts AS (
    SELECT rating, funding_quarter, count(*) AS loan_count, count(*) FILTER (bounced) AS bounced_count
    FROM rated GROUP BY ALL
), pairs AS (
    SELECT rating, funding_quarter, avg((sign(bad.badness - good.badness) + 1) / 2) AS auc
    FROM rated bad JOIN rated good USING (rating, funding_quarter)
    WHERE bad.bounced AND NOT good.bounced
    GROUP BY ALL
), gaps AS (
    SELECT rating, funding_quarter,
           abs(avg(below) FILTER (own AND bounced) - avg(below) FILTER (own AND NOT bounced)) AS gap,
           abs(avg(below) FILTER (own) - avg(below) FILTER (NOT own)) AS shift
    FROM (
        SELECT rating, cohorts.funding_quarter, cut, bounced, CAST(badness <= cut AS INT) AS below,
               rated.funding_quarter = cohorts.funding_quarter AS own
        FROM cohorts JOIN rated USING (rating)
        JOIN (SELECT DISTINCT rating, badness AS cut FROM rated) USING (rating)
        WHERE rated.funding_quarter <= cohorts.funding_quarter
    )
    GROUP BY rating, funding_quarter, cut
)
SELECT rating, funding_quarter, loan_count, bounced_count, auc, max(gap) AS ks, max(shift) AS drift
FROM cohorts JOIN gaps USING (rating, funding_quarter) LEFT JOIN pairs USING (rating, funding_quarter)
GROUP BY ALL
