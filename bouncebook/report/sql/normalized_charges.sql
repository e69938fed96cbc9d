-- Platform A's charges with their resolution.
SELECT money_transfer_id,
       state IS NOT DISTINCT FROM 'RESOLVED' AS platform_resolved,
       description,
       CASE WHEN state = 'RESOLVED' THEN updated_at END AS resolved_date
FROM charges_a
WHERE created_at > TIMESTAMP '2023-01-01'
