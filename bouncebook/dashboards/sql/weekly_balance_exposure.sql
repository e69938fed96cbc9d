-- Each uncured loan's weekly balance against the portfolio.
-- uses: report
SELECT *, nsf_amount / nullif(week_portfolio_outstanding, 0) AS nsf_percentage
FROM (
    SELECT posted_week, posted_year, loan_id, min(outstanding_balance) AS nsf_amount,
           max(portfolio_outstanding) AS week_portfolio_outstanding
    FROM report
    WHERE first_nsf AND resolved IS FALSE
    GROUP BY ALL
)
