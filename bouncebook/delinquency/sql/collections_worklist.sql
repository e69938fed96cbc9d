-- Live loans with unresolved bounces and no running plan.
-- uses: first_nsf_events, month_end_loan_book
SELECT loan_id, count(*) AS open_count, ifnull(sum(amount), 0) AS open_amount,
       CAST(DATE '2026-03-01' - min(posted_date) AS INTEGER) AS oldest_days,
       stage, outstanding_balance
FROM (SELECT DISTINCT * EXCLUDE (is_first_nsf) FROM first_nsf_events)
LEFT JOIN (FROM month_end_loan_book WHERE month_end = DATE '2026-02-28') USING (loan_id)
WHERE loan_id IS NOT NULL AND posted_date < DATE '2026-03-01' AND platform_resolved IS NOT TRUE
  AND ifnull(stage NOT IN ('closed', 'settled', 'writtenoff'), true)
  AND NOT EXISTS (
      FROM payment_plans
      WHERE loan_guid = loan_id AND start_date < TIMESTAMP '2026-03-02'
        AND ifnull(end_date >= TIMESTAMP '2026-03-01', true)
  )
GROUP BY loan_id, stage, outstanding_balance
