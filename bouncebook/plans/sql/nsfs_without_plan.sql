-- The first NSFs whose id is known to differ from all attributed ones.
-- uses: plan_attribution
FROM first_nsfs WHERE transaction_id <> ALL (SELECT transaction_id FROM plan_attribution)
