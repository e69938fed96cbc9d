-- First NSFs with and without a plan.
-- uses: nsfs_without_plan
SELECT *, pp_guid IS NOT NULL AS has_pp
FROM (FROM plan_attribution UNION ALL BY NAME FROM nsfs_without_plan)
