-- Rows, nulls and repeats of every raw table.
WITH cells AS (
    SELECT 'ledger' AS table_name, to_json(t) AS cells FROM ledger AS t
    UNION ALL SELECT 'charges_a', to_json(t) FROM charges_a AS t
    UNION ALL SELECT 'charges_b', to_json(t) FROM charges_b AS t
    UNION ALL SELECT 'charge_details_b', to_json(t) FROM charge_details_b AS t
    UNION ALL SELECT 'loan_snapshots', to_json(t) FROM loan_snapshots AS t
    UNION ALL SELECT 'adjudications', to_json(t) FROM adjudications AS t
    UNION ALL SELECT 'loans', to_json(t) FROM loans AS t
    UNION ALL SELECT 'loan_risk', to_json(t) FROM loan_risk AS t
    UNION ALL SELECT 'merchants', to_json(t) FROM merchants AS t
    UNION ALL SELECT 'portfolio_snapshots', to_json(t) FROM portfolio_snapshots AS t
    UNION ALL SELECT 'payment_plans', to_json(t) FROM payment_plans AS t
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (json_type(cells, column_name) = 'NULL') AS null_count,
       count(*) - count(DISTINCT cells) AS repeated_rows
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM cells)
GROUP BY table_name, column_name
