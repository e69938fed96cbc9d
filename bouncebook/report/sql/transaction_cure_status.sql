-- The transactions with their calendar and cure status.
-- uses: identified_transactions
SELECT loan_id, transaction_id, a_transaction_id, b_transaction_id, amount, posted_date,
       CAST(strftime(posted_date, '%V') AS INTEGER) AS posted_week,
       CAST(month(posted_date) AS INTEGER) AS posted_month,
       strftime(posted_date, '%G') AS posted_year,
       pymt_type, is_first_nsf AS first_nsf, platform_resolved, resolved_date,
       CAST(CAST(resolved_date AS DATE) - posted_date AS INTEGER) AS time_to_cure,
       CASE WHEN NOT platform_resolved OR time_to_cure > 14 THEN false
            WHEN platform_resolved AND time_to_cure IS NOT NULL THEN true END AS resolved,
       nsf_source IS NOT NULL AS is_nsf, nsf_source
FROM identified_transactions
