-- Each plan's choice of NSF, and then each NSF's choice among those plans.
-- uses: plan_candidates
SELECT DISTINCT ON (transaction_id) *
FROM (
    SELECT DISTINCT ON (pp_guid) *
    FROM plan_candidates AS candidate
    ORDER BY posted_date DESC, transaction_id, candidate
) AS choice
ORDER BY posted_date DESC, plan_start, pp_guid, choice
