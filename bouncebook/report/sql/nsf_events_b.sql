-- The least combination of a charge, a note and a ledger line, for each platform B id.
SELECT DISTINCT ON (b_transaction_id) *
FROM (
    SELECT charge.loan_guid AS loan_id, line.correlation_guid AS a_transaction_id,
           transaction_guid AS b_transaction_id, effective_date AS posted_date,
           CAST(effective_amount AS DECIMAL(28, 2)) AS amount,
           is_nsf_resolved AS platform_resolved, description,
           CASE WHEN is_nsf_resolved THEN ifnull(note.resolved_date, note.updated_date) END
               AS resolved_date,
           'B' AS nsf_source
    FROM charges_b AS charge
    LEFT JOIN charge_details_b AS note ON nsf_transaction_guid = transaction_guid
    LEFT JOIN ledger AS line ON b_transaction_guid = transaction_guid
    WHERE created_at > TIMESTAMP '2023-01-01'
)
ORDER BY posted_date, resolved_date, a_transaction_id, loan_id, amount, platform_resolved,
         description
