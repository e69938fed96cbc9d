-- Gaps, overlaps and surplus open versions of each loan.
-- uses: loan_versions
SELECT *, open_count <= 1 AND inverted_count = 0 AND gap_count = 0 AND overlap_count = 0 AS is_clean
FROM (
    SELECT loan_id, count(*) AS version_count, count(*) - count(dbt_valid_to) AS open_count,
           count(*) FILTER (inverted) AS inverted_count,
           count(*) FILTER (NOT inverted AND dbt_valid_from > latest_end) AS gap_count,
           count(*) FILTER (NOT inverted AND dbt_valid_from < latest_end) AS overlap_count
    FROM (
        SELECT *, ifnull(dbt_valid_to < dbt_valid_from, false) AS inverted,
               max(ifnull(dbt_valid_to, 'infinity')) OVER (
                   PARTITION BY loan_id, inverted ORDER BY dbt_valid_from, dbt_valid_to
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS latest_end
        FROM loan_versions
    )
    GROUP BY loan_id
)
