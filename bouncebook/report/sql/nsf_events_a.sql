-- The least pair of a charge and a reversal, for each platform A id.
-- uses: normalized_charges, reversal_totals
SELECT DISTINCT ON (a_transaction_id)
       loan_id, a_transaction_id, b_transaction_id, posted_date, amount, platform_resolved,
       description, resolved_date, 'A' AS nsf_source
FROM normalized_charges
JOIN ledger_reversals USING (money_transfer_id)
JOIN reversal_totals USING (money_transfer_id)
ORDER BY posted_date, b_transaction_id, loan_id, resolved_date, amount, platform_resolved,
         description
