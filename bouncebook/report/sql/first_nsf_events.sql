-- The flagged events that are not displaced.
-- uses: precedence_verdicts
SELECT * EXCLUDE (nsf_source, dbt_valid_from, state, dpd, prev_resolved_date, rule_number, dropped),
       nsf_source
FROM precedence_verdicts
WHERE NOT dropped
