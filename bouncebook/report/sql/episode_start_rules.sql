-- The first of the six episode rules that holds for each event.
-- uses: events_with_versions
SELECT * EXCLUDE (earliest),
       CAST(list_position([
           posted_date = earliest,
           prev_resolved_date IS NULL,
           prev_resolved_date >= posted_date,
           state IN ('writtenoff', 'readyforsettlement', 'readyforwriteoff', 'settled',
                     'suspended'),
           dpd > 2,
           true
       ], true) AS INTEGER) AS rule_number,
       rule_number IN (1, 6) AS is_first_nsf
FROM (
    SELECT *, lag(resolved_date) OVER history AS prev_resolved_date,
           first_value(posted_date) OVER history AS earliest
    FROM events_with_versions
    WINDOW history AS (
        PARTITION BY loan_id
        ORDER BY posted_date, nsf_source, b_transaction_id, a_transaction_id, dbt_valid_from,
                 state, dpd
    )
)
