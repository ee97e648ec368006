{events}
SELECT message_id, receive_count, object_key, size, etag, sequencer, event_time, event_name FROM created
