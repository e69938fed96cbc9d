-- Runs of two or more bounced attempts on one loan.
-- uses: regular_lines
WITH attempts AS (
    SELECT loan_id, money_transfer_id, min(posted_at) AS attempted_at,
           bool_or(is_reversal) AS bounced,
           rank() OVER (PARTITION BY loan_id ORDER BY min(posted_at), money_transfer_id) AS place,
           count(*) OVER (PARTITION BY loan_id) AS last_place
    FROM regular_lines
    WHERE loan_id IS NOT NULL AND money_transfer_id IS NOT NULL
    GROUP BY loan_id, money_transfer_id
)
SELECT loan_id, arg_min(money_transfer_id, place) AS first_transfer_id,
       min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS streak_length,
       max(place) < max(last_place) AS recovered
FROM (
    SELECT *, place - rank() OVER (PARTITION BY loan_id ORDER BY place) AS run
    FROM attempts
    WHERE bounced
)
GROUP BY loan_id, run
HAVING count(*) >= 2
