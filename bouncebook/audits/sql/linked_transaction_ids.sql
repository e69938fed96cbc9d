-- The groups of ids that ledger lines chain together.
WITH RECURSIVE links AS (
    SELECT DISTINCT id, unnest(ids) AS other
    FROM (
        SELECT list_distinct([
                   'A:' || correlation_guid, 'B:' || b_transaction_guid, 'T:' || money_transfer_id
               ]) AS ids,
               unnest(ids) AS id
        FROM ledger
    )
), reachable AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id[1] AS id_kind, id[3:] AS id_value, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY id
