SELECT request_id, message_id, timezone('UTC', published_at) AS published_at, body
FROM ready_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY request_id)
