-- Each loan's term in instalments and in months.
SELECT loan_guid, repayment_schedule,
       TRY_CAST(round(loan_term) AS INTEGER) AS loan_term_length,
       per_year / 12 AS term_quotient,
       loan_term_length / term_quotient AS term_months
FROM loans
LEFT JOIN (VALUES ('daily', 365), ('weekly', 52), ('bi-weekly', 26))
  AS schedules(repayment_schedule, per_year) USING (repayment_schedule)
