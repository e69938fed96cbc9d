-- The plans with their reporting category.
-- uses: normalized_plans
SELECT * EXCLUDE (plan_types)
FROM normalized_plans
LEFT JOIN (VALUES
    ('Deferred', ['deferred']),
    ('Reduction and skip', ['skip_payment', 'reduction', 'up_to_50', '51_to_80']),
    ('Restructured', ['restructured_plan', 'frequency_plan']),
    ('Other', ['nominal', 'covid_recovered'])
) AS categories(plan_category, plan_types) ON list_contains(plan_types, plan_type)
