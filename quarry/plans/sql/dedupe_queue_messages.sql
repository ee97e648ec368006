SELECT message_id, MIN(received_at) AS first_received_at, COUNT(*) AS n_deliveries,
       MAX(receive_count) AS max_receive_count,
       CAST(arg_min(len(records), (received_at, len(records))) AS INTEGER) AS n_records
FROM queue_messages GROUP BY message_id
