-- Payments and bounces in the 60 days on either side of a plan's start.
-- uses: plan_attribution
SELECT plan_type, plan_category, count(DISTINCT pp_guid) AS plan_count,
       count(*) FILTER (pymt_type = 'Payment' AND day BETWEEN -60 AND -1) AS payments_before,
       count(*) FILTER (pymt_type = 'NSF' AND day BETWEEN -60 AND -1) AS nsfs_before,
       count(*) FILTER (pymt_type = 'Payment' AND day BETWEEN 0 AND 59) AS payments_after,
       count(*) FILTER (pymt_type = 'NSF' AND day BETWEEN 0 AND 59) AS nsfs_after,
       nsfs_before / nullif(nsfs_before + payments_before, 0) AS rate_before,
       nsfs_after / nullif(nsfs_after + payments_after, 0) AS rate_after
FROM (
    SELECT plan_type, plan_category, pp_guid, pymt_type,
           loan_transactions.posted_date - plan_start AS day
    FROM plan_attribution
    LEFT JOIN loan_transactions USING (loan_id)
    WHERE plan_start BETWEEN DATE '2024-03-01' AND DATE '2025-12-31'
)
GROUP BY plan_type, plan_category
