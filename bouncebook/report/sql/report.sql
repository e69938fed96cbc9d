-- Every transaction with all attributes of its id.
-- uses: transaction_cure_status, merchant_attributes, loan_state_bands, portfolio_at_posting
SELECT * EXCLUDE (as_of_date, loan_age_days, age_bucket, portfolio_outstanding),
       loan_age_days, age_bucket, portfolio_outstanding
FROM transaction_cure_status
NATURAL LEFT JOIN (
    FROM merchant_attributes
    NATURAL JOIN loan_state_at_posting
    NATURAL JOIN loan_state_bands
    NATURAL JOIN portfolio_at_posting
)
