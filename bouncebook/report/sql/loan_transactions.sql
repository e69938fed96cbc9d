-- Bounces and daily payments, stacked.
-- uses: reported_bounces, daily_payments
FROM reported_bounces UNION ALL BY NAME SELECT *, 'Payment' AS pymt_type FROM daily_payments
