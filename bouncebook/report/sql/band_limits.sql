-- Every band's label and the values from which and below which it applies.
SELECT scheme, label, CAST(low AS DOUBLE) AS low,
       lead(CAST(low AS DOUBLE), 1, 'inf') OVER (PARTITION BY scheme ORDER BY low) AS high
FROM (
    SELECT scheme, unnest(list_prepend(-1e308, edges)) AS low, unnest(labels) AS label
    FROM (VALUES
        ('fico', [600, 650, 700, 750],
         ['below 600', '600-649', '650-699', '700-749', '750 or above']),
        ('balance', [10000, 20000, 50000],
         ['below $10k', '$10K-$20k', '$20K-$50k', '$50k or above']),
        ('age', [90, 180, 365],
         ['less than 3 months', '3-6 months', '6-12 months', '12 months or above']),
        ('term', [9, 12, 18],
         ['less than 9 months', '9-12 months', '12-18 months', '18 months or above']),
        ('sales', [50000, 100000, 200000, 1000000],
         ['below $50k', '$50K-$100k', '$100k-$200k', '$200k-$1M', '$1M or above']),
        ('origination', [25000, 50000, 100000],
         ['below $25k', '$25K-$50k', '$50K-$100k', '$100k or above'])
    ) AS schemes(scheme, edges, labels)
)
