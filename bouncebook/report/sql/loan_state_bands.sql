-- The bands of each transaction id's loan state.
-- uses: loan_state_at_posting, band_limits
SELECT transaction_id, score.label AS fico_bucket, balance.label AS balance_bucket,
       age.label AS age_bucket
FROM loan_state_at_posting
LEFT JOIN band_limits AS score ON score.scheme = 'fico' AND score.low <= fico AND fico < score.high
LEFT JOIN band_limits AS balance
  ON balance.scheme = 'balance'
 AND balance.low <= outstanding_balance AND outstanding_balance < balance.high
LEFT JOIN band_limits AS age
  ON age.scheme = 'age' AND age.low <= loan_age_days AND loan_age_days < age.high
