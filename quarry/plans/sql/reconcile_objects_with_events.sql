{events}
, state AS (
  SELECT object_key, MAX(event_time) AS event_time,
         arg_max(struct_pack(size := size), (event_time, lpad(upper(sequencer), 64, '0'))).size AS event_size
  FROM distinct_events WHERE object_key IS NOT NULL GROUP BY object_key
)
SELECT object_key, o.size AS object_size, s.event_size, s.event_time,
       CASE WHEN s.object_key IS NULL THEN 'no_event' WHEN o.object_key IS NULL THEN 'no_object'
            WHEN o.size = s.event_size THEN 'same_size' ELSE 'size_differs' END AS state
FROM mirror_objects o FULL JOIN state s USING (object_key)
