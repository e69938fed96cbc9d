-- The plans ranked by their start, latest first.
SELECT rank() OVER (ORDER BY start_date DESC NULLS FIRST) AS sort_rank,
       ifnull(guid, b_guid) AS pp_guid, loan_guid, merchant_guid, plan_type,
       CAST(start_date AS DATE) AS plan_start, CAST(end_date AS DATE) AS plan_end
FROM payment_plans
ORDER BY sort_rank
