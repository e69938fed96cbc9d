-- Bounce rates with all subtotals.
-- uses: report
SELECT CAST(grouping(posted_year, industry, province, risk_group_combined) AS INTEGER) AS rolled_up,
       posted_year, industry, province, risk_group_combined,
       ifnull(sum(amount) FILTER (NOT is_nsf), 0) AS payment_amount,
       ifnull(sum(amount) FILTER (is_nsf), 0) AS nsf_amount,
       nsf_amount / nullif(nsf_amount + payment_amount, 0) AS nsf_amount_rate,
       count(DISTINCT loan_id) FILTER (is_nsf) AS nsf_loan_count
FROM report
GROUP BY CUBE (posted_year, industry, province, risk_group_combined)
HAVING count(*) > 0
