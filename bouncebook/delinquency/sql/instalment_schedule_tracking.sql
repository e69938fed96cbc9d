-- Every instalment due, with the attempts made in its period.
-- uses: loan_terms, regular_lines
WITH attempts AS (
    SELECT loan_id, min(posted_at) AS attempted_at, bool_or(is_reversal) AS bounced
    FROM regular_lines
    WHERE money_transfer_id IS NOT NULL
    GROUP BY loan_id, money_transfer_id
), due AS (
    SELECT loan_id, period, CAST(day AS DATE) AS due_date,
           due_date - CAST(loan_deposited_at AS DATE) AS age, CAST(age // period AS INT) AS number
    FROM loan_terms
    JOIN (VALUES ('daily', 1), ('weekly', 7), ('bi-weekly', 14)) AS p(repayment_schedule, period)
        USING (repayment_schedule),
    generate_series(DATE '2024-01-01', DATE '2026-02-28', INTERVAL 1 DAY) AS days(day)
    WHERE age % period = 0 AND number BETWEEN 1 AND loan_term_length AND NOT EXISTS (
        FROM loan_snapshots
        WHERE loan_guid = loan_id AND state IN ('closed', 'settled', 'writtenoff')
          AND CAST(dbt_valid_from AS DATE) <= day)
), counted AS (
    SELECT due.loan_id, number AS instalment_number, due_date, count(bounced) AS attempt_count,
           count(*) FILTER (bounced) AS bounced_count
    FROM due LEFT JOIN attempts ON attempts.loan_id = due.loan_id
        AND attempted_at >= due_date AND attempted_at < due_date + period
    GROUP BY ALL
)
SELECT *, CASE attempt_count WHEN 0 THEN 'not attempted' WHEN bounced_count THEN 'bounced'
          ELSE 'collected' END AS status,
       count(*) FILTER (attempt_count = bounced_count)
           OVER (PARTITION BY loan_id ORDER BY instalment_number) AS uncollected_to_date
FROM counted
