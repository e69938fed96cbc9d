-- Each transaction with its own loan's facts, once per risk rating.
-- uses: identified_transactions, loan_terms, sales_at_funding, merchant_provinces, client_types
SELECT loan_id, transaction_id, posted_date, loan_terms.* EXCLUDE (loan_id),
       adjudication_date, avg_monthly_sales, sales_bucket, macro_industry AS industry, province,
       CAST(risk_group_combined AS VARCHAR) AS risk_group_combined,
       ifnull(client_type, 'New') AS client_type
FROM identified_transactions
LEFT JOIN loan_terms USING (loan_id)
LEFT JOIN sales_at_funding USING (loan_id)
LEFT JOIN client_types ON loan_guid = loan_id
LEFT JOIN (merchants JOIN merchant_provinces USING (guid)) ON guid = loan_terms.merchant_guid
