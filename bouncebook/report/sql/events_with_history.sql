-- Each event with the resolution before it and its loan's first bounce day.
-- uses: nsf_events
SELECT *, lag(resolved_date) OVER history AS prev_resolved_date,
       first_value(posted_date) OVER history AS earliest_nsf_date
FROM nsf_events
WINDOW history AS (
    PARTITION BY loan_id ORDER BY posted_date, nsf_source, b_transaction_id, a_transaction_id
)
