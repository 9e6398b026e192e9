-- Payloads delivered in more than one raw_feed row, keyed by their SHA-256.
SELECT sha256(value) AS value_hash,
       count(*) AS "rows",
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       min(msg_time) AS first_msg_time,
       max(msg_time) AS last_msg_time
FROM raw_feed
WHERE value IS NOT NULL
GROUP BY sha256(value)
HAVING count(*) > 1
