-- Each event with every ended version of its loan in force on its day.
-- uses: nsf_events, loan_versions
SELECT event.*, dbt_valid_from, state, dpd
FROM nsf_events AS event
LEFT JOIN loan_versions AS version
  ON version.loan_id = event.loan_id AND posted_date BETWEEN dbt_valid_from AND dbt_valid_to
