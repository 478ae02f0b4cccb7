-- One copy of every record of the three topics.
SELECT DISTINCT 'messages' AS topic, * FROM messages
UNION ALL SELECT DISTINCT 'delivery_requests' AS topic, * FROM delivery_requests
UNION ALL SELECT DISTINCT 'delivery_batches' AS topic, * FROM delivery_batches
