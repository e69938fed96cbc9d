-- Every first NSF with every plan that could have followed from it.
-- uses: first_nsfs, categorized_plans
SELECT first_nsfs.*, pp_guid, plan_start, plan_end, plan_type,
       CAST(plan_start - posted_date AS INTEGER) AS time_to_payment_plan, plan_category
FROM first_nsfs
JOIN categorized_plans ON loan_guid = loan_id
WHERE pp_guid IS NOT NULL AND time_to_payment_plan BETWEEN 0 AND 55
  AND CASE plan_category
          WHEN 'Deferred' THEN ifnull(resolved_date, 'infinity') > plan_start
          WHEN 'Reduction and skip' THEN resolved_date < plan_start
          WHEN 'Restructured' THEN resolved_date < plan_start
          WHEN 'Other' THEN true
      END
