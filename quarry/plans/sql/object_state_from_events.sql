{events}
SELECT object_key,
       arg_max(size, (event_time, lpad(upper(sequencer), 64, '0'))) AS size,
       arg_max(etag, (event_time, lpad(upper(sequencer), 64, '0'))) AS etag,
       MAX(event_time) AS event_time,
       arg_max(sequencer, (event_time, lpad(upper(sequencer), 64, '0'))) AS sequencer,
       COUNT(*) AS n_events
FROM distinct_events GROUP BY object_key
