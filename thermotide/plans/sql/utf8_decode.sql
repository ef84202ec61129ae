-- Strict UTF-8 decode of each payload; null and invalid where it is not UTF-8.
SELECT message_id, try(decode(value)) AS text, try(decode(value)) IS NOT NULL AS valid
FROM messages
