-- The plans of both platforms in one form.
SELECT ifnull(guid, b_guid) AS pp_guid, loan_guid, merchant_guid, plan_type,
       CAST(start_date AS DATE) AS plan_start, CAST(end_date AS DATE) AS plan_end
FROM payment_plans
