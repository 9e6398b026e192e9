-- Missing offset ranges between consecutive distinct offsets of each topic partition.
WITH offsets AS (
    SELECT DISTINCT msg_partition, msg_offset FROM raw_feed
),
nexts AS (
    SELECT msg_partition, msg_offset,
           lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS next_offset
    FROM offsets
)
SELECT msg_partition, msg_offset AS gap_after, next_offset - msg_offset - 1 AS missing
FROM nexts
WHERE next_offset - msg_offset > 1
