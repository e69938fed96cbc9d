-- The mix and rate effects of each segment on a year's change in the first-NSF rate.
-- uses: nsf_rate_by_segment
WITH shares AS (
    SELECT dimension, to_json([segment]) AS tag, CAST(posted_year AS INTEGER) AS year,
           (nsf_count + payment_count)
               / sum(nsf_count + payment_count) OVER (PARTITION BY dimension, posted_year) AS part,
           nsf_frequency_rate
    FROM nsf_rate_by_segment
    WHERE nsf_count + payment_count > 0
)
SELECT dimension, tag ->> 0 AS segment, CAST(year AS VARCHAR) AS posted_year,
       ifnull(earlier.part, 0) AS prior_share, ifnull(later.part, 0) AS share,
       earlier.nsf_frequency_rate AS prior_rate, later.nsf_frequency_rate AS rate,
       (share - prior_share) * list_avg([rate, prior_rate]) AS mix_effect,
       ifnull((rate - prior_rate) * list_avg([share, prior_share]), 0) AS rate_effect
FROM (SELECT * REPLACE (year + 1 AS year) FROM shares) AS earlier
FULL JOIN shares AS later USING (dimension, tag, year)
WHERE year IN (SELECT year FROM shares) AND year - 1 IN (SELECT year FROM shares)
