-- Shared decoding of queue deliveries into records and object-created events.
WITH deliveries AS (
  SELECT message_id, receive_count, received_at, records FROM queue_messages
), recs AS (
  SELECT d.message_id, d.receive_count, d.received_at, CAST(r.pos - 1 AS INTEGER) AS pos, d.records[r.pos].body AS body
  FROM deliveries d, LATERAL (SELECT UNNEST(range(1, CAST(len(d.records) + 1 AS BIGINT))) AS pos) r
), parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
                 THEN json_array_length(body, '$.Records') END AS n_ev
  FROM recs
), events AS (
  SELECT p.message_id, p.receive_count, p.received_at,
         json_extract(p.body, '$.Records[' || e.i || ']') AS ev
  FROM parsed p, LATERAL (SELECT UNNEST(range(CAST(p.n_ev AS BIGINT))) AS i) e
  WHERE p.n_ev > 0
), created AS (
  SELECT message_id, receive_count, received_at,
         url_decode(replace(ev->>'$.s3.object.key', '+', ' ')) AS object_key,
         TRY_CAST(ev->>'$.s3.object.size' AS BIGINT) AS size,
         ev->>'$.s3.object.eTag' AS etag,
         ev->>'$.s3.object.sequencer' AS sequencer,
         TRY_CAST(ev->>'$.eventTime' AS TIMESTAMPTZ) AS event_time,
         ev->>'$.eventName' AS event_name
  FROM events WHERE starts_with(ev->>'$.eventName', 'ObjectCreated:')
), distinct_events AS (
  SELECT * FROM created
  QUALIFY row_number() OVER (PARTITION BY object_key, sequencer ORDER BY received_at) = 1
)
