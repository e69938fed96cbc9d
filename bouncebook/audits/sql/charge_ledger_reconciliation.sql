-- Charges against reversals, per platform and key.
-- uses: ledger_reversals
WITH charged AS (
    SELECT platform, match_key, count(*) AS items, sum(amount) AS amount
    FROM (
        SELECT 'A' AS platform, money_transfer_id AS match_key, amount, created_at FROM charges_a
        UNION ALL SELECT 'B', transaction_guid, effective_amount, created_at FROM charges_b
    )
    WHERE created_at > TIMESTAMP '2023-01-01'
    GROUP BY ALL
), reversed AS (
    SELECT if(b_transaction_id IS NULL, 'A', 'B') AS platform,
           ifnull(b_transaction_id, money_transfer_id) AS match_key,
           count(*) AS items, sum(debit_amount) AS amount
    FROM ledger_reversals
    GROUP BY ALL
)
SELECT *,
       CASE WHEN match_key IS NULL THEN 'no key'
            WHEN charge_count = 0 THEN 'no charge'
            WHEN reversal_count = 0 THEN 'no reversal'
            WHEN charge_amount <> reversal_amount THEN 'amount differs'
            ELSE 'matched' END AS status
FROM (
    SELECT ifnull(charged.platform, reversed.platform) AS platform,
           ifnull(charged.match_key, reversed.match_key) AS match_key,
           ifnull(charged.items, 0) AS charge_count, ifnull(reversed.items, 0) AS reversal_count,
           CAST(ifnull(charged.amount, 0) AS DECIMAL(28, 2)) AS charge_amount,
           CAST(ifnull(reversed.amount, 0) AS DECIMAL(28, 2)) AS reversal_amount
    FROM charged
    FULL JOIN reversed ON charged.platform = reversed.platform
                      AND charged.match_key IS NOT DISTINCT FROM reversed.match_key
)
