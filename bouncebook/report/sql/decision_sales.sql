-- The monthly sales that each credit decision states.
SELECT merchant_guid, created_at, target_id,
       CASE WHEN json_type(stated) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR regexp_full_match(stated ->> '$', '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(stated ->> '$' AS DECIMAL(38, 12))) AS BIGINT)
       END AS monthly_sales
FROM (
    SELECT *, TRY_CAST(offer_context AS JSON) -> '$."merchant.average_monthly_sales"' AS stated
    FROM adjudications
)
