-- Manual payments allocated to bounces, by stepping through each loan's days.
-- uses: nsf_events
WITH RECURSIVE owed AS (
    FROM nsf_events WHERE amount > 0 AND loan_id IS NOT NULL AND posted_date IS NOT NULL
), taken AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY loan_id ORDER BY posted_date, nsf_source, b_transaction_id, a_transaction_id
    ) AS owed_so_far
    FROM owed
    WHERE nsf_source = 'B' OR NOT EXISTS (
        FROM owed b WHERE b.nsf_source = 'B' AND b.b_transaction_id = owed.b_transaction_id)
), days AS (
    SELECT loan_id, day, sum(bounced) AS bounced, sum(cash) AS cash,
           row_number() OVER (PARTITION BY loan_id ORDER BY day) AS step
    FROM (
        SELECT loan_id, posted_date AS day, amount AS bounced, 0 AS cash FROM taken
        UNION ALL
        SELECT ifnull(loan_guid, correlation_id), CAST(posted_at AS DATE), 0, debit_amount
        FROM ledger
        WHERE request_type = 'manual_payments' AND debit_amount > 0 AND posted_at IS NOT NULL
          AND transaction_type IN ('Principal Paid', 'Interest Paid')
    )
    GROUP BY loan_id, day
), walk AS (
    SELECT loan_id, day, step, bounced AS due, least(bounced, cash) AS paid FROM days WHERE step = 1
    UNION ALL
    SELECT days.loan_id, days.day, days.step, due + bounced, least(due + bounced, paid + cash)
    FROM walk JOIN days ON days.loan_id = walk.loan_id AND days.step = walk.step + 1
)
SELECT nsf_source, a_transaction_id, b_transaction_id, loan_id, posted_date, amount, resolved_date,
       CAST(max(greatest(least(paid - owed_so_far + amount, amount), 0)) AS DECIMAL(28, 2))
           AS recovered_amount,
       min(day) FILTER (paid >= owed_so_far) AS recovered_date
FROM taken JOIN walk USING (loan_id)
GROUP BY ALL
