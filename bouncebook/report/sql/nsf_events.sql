-- The events of both platforms.
-- uses: nsf_events_a, nsf_events_b
FROM nsf_events_a UNION ALL BY NAME FROM nsf_events_b
