-- Each week's balances at risk, and the share of the ten largest.
-- uses: weekly_balance_exposure
SELECT posted_year, posted_week, count(*) AS loan_count,
       CAST(ifnull(sum(nsf_amount), 0) AS DECIMAL(28, 2)) AS exposed_balance,
       max(week_portfolio_outstanding) AS week_portfolio_outstanding,
       exposed_balance / nullif(max(week_portfolio_outstanding), 0) AS exposed_share,
       list_sum(list(nsf_amount ORDER BY nsf_amount DESC NULLS LAST)[1:10])
           / nullif(exposed_balance, 0) AS top_ten_share
FROM weekly_balance_exposure
GROUP BY posted_year, posted_week
