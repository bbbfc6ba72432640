-- Usable messages, oldest first, in batches of 50.
SELECT message_id, place // 50 + 1 AS batch_no, (place % 50 + 1)::INT AS position,
       bucket_name, filename, size_bytes, arrived_at
FROM (SELECT *, row_number() OVER (ORDER BY publish_time, message_id) - 1 AS place FROM ${usable_notices})
