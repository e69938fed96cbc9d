-- The share of each funding month's loans that has bounced by each month on book.
-- uses: nsf_events
SELECT funding_month, CAST(months AS INTEGER) AS months_on_book, count(*) AS loan_count,
       count(*) FILTER (bounce_month <= months) AS bounced_count,
       bounced_count / loan_count AS bounced_rate,
       ifnull(sum(principal_amount) FILTER (bounce_month <= months), 0)
           / nullif(sum(principal_amount), 0) AS principal_rate
FROM (
    SELECT CAST(date_trunc('month', loan_deposited_at) AS DATE) AS funding_month, principal_amount,
           date_diff('month', funding_month, first_bounce) AS bounce_month,
           unnest(generate_series(0, date_diff('month', funding_month, DATE '2026-02-01')))
               AS months
    FROM loans
    LEFT JOIN (SELECT loan_id, min(posted_date) AS first_bounce FROM nsf_events GROUP BY ALL)
      ON loan_id = loan_guid
    WHERE CAST(loan_deposited_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2026-02-28'
)
GROUP BY funding_month, months
