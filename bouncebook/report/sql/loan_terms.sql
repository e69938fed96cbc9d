-- Each loan's term and size, with their bands.
-- uses: loan_term_months, band_limits
SELECT loan_guid AS loan_id, merchant_guid, loan_deposited_at, loans.repayment_schedule,
       loan_term_length, principal_amount AS loan_amount, term_quotient, term_months,
       term.label AS term_bucket, size.label AS origination_amount_bucket
FROM loans
JOIN loan_term_months USING (loan_guid)
LEFT JOIN band_limits AS term
  ON term.scheme = 'term' AND term.low <= term_months AND term_months < term.high
LEFT JOIN band_limits AS size
  ON size.scheme = 'origination' AND size.low <= principal_amount AND principal_amount < size.high
