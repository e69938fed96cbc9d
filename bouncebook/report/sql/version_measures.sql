-- Every loan version with its days past due and the share paid.
SELECT * EXCLUDE (overridden_dpd, final_delinquency),
       ifnull(overridden_dpd, final_delinquency) AS dpd,
       1 - CAST(principal_balance AS DOUBLE) / nullif(new_cash, 0) AS percentage_paid
FROM loan_snapshots
