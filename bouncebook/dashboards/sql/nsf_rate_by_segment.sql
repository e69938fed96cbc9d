-- Yearly first-NSF rates by each segment column.
-- uses: report
SELECT dimension, segment, posted_year, count(DISTINCT loan_id) AS loan_count,
       count(*) FILTER (NOT is_nsf) AS payment_count,
       ifnull(sum(amount) FILTER (NOT is_nsf), 0) AS payment_amount,
       count(*) FILTER (first_nsf) AS nsf_count,
       ifnull(sum(amount) FILTER (first_nsf), 0) AS nsf_amount,
       nsf_count / nullif(nsf_count + payment_count, 0) AS nsf_frequency_rate,
       nsf_amount / nullif(nsf_amount + payment_amount, 0) AS nsf_amount_rate
FROM report UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    fico_bucket, balance_bucket, age_bucket, term_bucket, sales_bucket, origination_amount_bucket,
    client_type, risk_group_combined, repayment_schedule, industry, province
))
GROUP BY dimension, segment, posted_year
