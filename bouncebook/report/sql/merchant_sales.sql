-- The highest stated sales per merchant and instant.
-- uses: decision_sales
SELECT merchant_guid, created_at AS adjudication_date, max(monthly_sales) AS avg_monthly_sales
FROM decision_sales
WHERE target_id = 5
GROUP BY ALL
