-- The province of each merchant's first legal address.
SELECT guid, TRY_CAST(addresses AS JSON) ->> '$.legal_business_address[0].province' AS province
FROM merchants
