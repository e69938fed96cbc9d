"""Payment plan analysis: attribution to bounces, time to uptake, and outcomes."""
