-- The loan facts by transaction id, with one sales figure per id.
-- uses: postings_with_loans
SELECT transaction_id, merchant_guid, loan_deposited_at, repayment_schedule, loan_term_length,
       loan_amount, risk_group_combined,
       first_value(avg_monthly_sales) OVER latest AS avg_monthly_sales,
       industry, province, term_quotient, term_months, term_bucket, client_type,
       first_value(sales_bucket) OVER latest AS sales_bucket, origination_amount_bucket
FROM postings_with_loans
WHERE transaction_id IS NOT NULL
WINDOW latest AS (
    PARTITION BY transaction_id
    ORDER BY adjudication_date DESC NULLS LAST, avg_monthly_sales DESC NULLS LAST
)
