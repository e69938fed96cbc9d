-- The ten merchants with the most uncured value, per year and industry.
-- uses: report
SELECT posted_year, industry,
       CAST(rank() OVER (
           PARTITION BY posted_year, industry ORDER BY ifnull(sum(amount), 0) DESC, merchant_guid
       ) AS INTEGER) AS merchant_rank,
       merchant_guid, ifnull(sum(amount), 0) AS nsf_amount, count(*) AS nsf_count,
       count(DISTINCT loan_id) AS loan_count
FROM report
WHERE is_nsf AND resolved IS FALSE AND merchant_guid IS NOT NULL
GROUP BY posted_year, industry, merchant_guid
QUALIFY merchant_rank <= 10
