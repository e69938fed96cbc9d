-- The loan state of each transaction id, with its bands.
-- uses: loan_state_bands
SELECT * EXCLUDE (loan_age_days, age_bucket), loan_age_days, age_bucket
FROM loan_state_at_posting
NATURAL JOIN loan_state_bands
