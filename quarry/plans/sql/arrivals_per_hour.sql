{events}
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start, COUNT(*) AS n_events,
       COUNT(DISTINCT object_key) AS n_keys
FROM distinct_events WHERE event_time IS NOT NULL GROUP BY 1
