-- The loan versions with their effective days past due.
SELECT * RENAME (loan_guid AS loan_id), ifnull(overridden_dpd, final_delinquency) AS dpd
FROM loan_snapshots
