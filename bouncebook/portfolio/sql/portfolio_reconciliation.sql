-- The reported portfolio balance against the sum of the loans' balances.
-- uses: loan_versions
SELECT as_of_date, reported_balance,
       CAST(ifnull(sum(outstanding_balance), 0) AS DECIMAL(28, 2)) AS book_balance,
       count(*) FILTER (outstanding_balance > 0) AS loan_count,
       CAST(reported_balance - book_balance AS DECIMAL(38, 2)) AS difference
FROM (
    SELECT DISTINCT ON (as_of_date, loan_id) as_of_date, reported_balance, outstanding_balance
    FROM (
        SELECT as_of_date, max(total_outstanding_balance) AS reported_balance
        FROM portfolio_snapshots
        GROUP BY ALL
    )
    LEFT JOIN loan_versions
      ON as_of_date BETWEEN dbt_valid_from AND ifnull(dbt_valid_to, 'infinity')
    ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC, state, dpd, outstanding_balance
)
GROUP BY as_of_date, reported_balance
