-- The reversal days on which three or more transfers of a loan bounced within 14 days.
-- uses: regular_lines
WITH bounces AS (
    SELECT DISTINCT loan_id, posted_date, money_transfer_id
    FROM regular_lines
    WHERE is_reversal AND money_transfer_id IS NOT NULL
)
SELECT loan_id, alert_date, count(DISTINCT money_transfer_id) AS transfer_count
FROM (SELECT DISTINCT loan_id, posted_date AS alert_date FROM bounces)
JOIN bounces USING (loan_id)
WHERE posted_date BETWEEN alert_date - 13 AND alert_date
GROUP BY ALL
HAVING transfer_count >= 3
