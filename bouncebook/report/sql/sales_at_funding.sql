-- Each loan with its merchant's last assessment before funding.
-- uses: merchant_sales, band_limits
SELECT DISTINCT ON (loan_guid)
       loan_guid AS loan_id, loans.merchant_guid, adjudication_date, avg_monthly_sales,
       label AS sales_bucket
FROM loans
LEFT JOIN merchant_sales
  ON merchant_sales.merchant_guid = loans.merchant_guid AND adjudication_date <= loan_deposited_at
LEFT JOIN band_limits ON scheme = 'sales' AND low <= avg_monthly_sales AND avg_monthly_sales < high
ORDER BY adjudication_date DESC NULLS LAST
