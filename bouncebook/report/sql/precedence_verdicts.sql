-- Whether platform B's record displaces each flagged event.
-- uses: episode_start_rules
SELECT *,
       b_transaction_id IS NULL AND EXISTS (
           FROM episode_start_rules AS sibling
           WHERE sibling.loan_id IS NOT DISTINCT FROM event.loan_id
             AND sibling.b_transaction_id IS NOT NULL
       ) AS dropped
FROM episode_start_rules AS event
