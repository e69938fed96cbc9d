-- Each week's lines that arrived more than a day after their booking.
-- uses: regular_lines
SELECT CAST(date_trunc('week', posted_date) AS DATE) AS week_monday,
       if(is_reversal, 'reversal', 'payment') AS line_kind,
       count(*) AS line_count, CAST(sum(debit_amount) AS DECIMAL(28, 2)) AS amount,
       count(*) FILTER (late) AS late_count,
       CAST(sum(if(late, debit_amount, 0)) AS DECIMAL(28, 2)) AS late_amount,
       late_amount / amount AS late_share, max(loaded_at) AS complete_at
FROM (SELECT *, loaded_at > posted_at + INTERVAL 24 HOURS AS late FROM regular_lines)
WHERE posted_date >= DATE '2024-01-01'
GROUP BY week_monday, line_kind
