{events}
SELECT message_id, received_at, pos, body FROM recs
