-- Each loan against all earlier loans of its merchant.
-- uses: nsf_events, loan_versions
WITH pairs AS (
    SELECT new.loan_guid AS renewal, merchant_guid, new.loan_deposited_at AS funded,
           old.loan_guid AS loan_id
    FROM loans new JOIN loans old USING (merchant_guid)
    WHERE old.loan_deposited_at < new.loan_deposited_at
), bounces AS (
    SELECT renewal, merchant_guid, count(DISTINCT pairs.loan_id) AS prior_loans,
           count(posted_date) AS prior_nsfs, max(posted_date) AS last_nsf_date,
           count(posted_date) FILTER (ifnull(resolved_date > funded, true)) AS open_nsfs,
           ifnull(sum(amount) FILTER (ifnull(resolved_date > funded, true)), 0) AS open_amount
    FROM pairs LEFT JOIN nsf_events
        ON nsf_events.loan_id = pairs.loan_id AND posted_date < CAST(funded AS DATE)
    GROUP BY ALL
), balances AS (
    SELECT DISTINCT ON (renewal, loan_id) renewal, outstanding_balance
    FROM pairs JOIN loan_versions USING (loan_id)
    WHERE funded BETWEEN dbt_valid_from AND ifnull(dbt_valid_to, 'infinity')
    ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC, state, dpd, outstanding_balance
)
SELECT renewal AS loan_id, * EXCLUDE (renewal), CAST((
    SELECT ifnull(sum(outstanding_balance), 0) FROM balances WHERE balances.renewal = bounces.renewal
) AS DECIMAL(28, 2)) AS prior_balance
FROM bounces
