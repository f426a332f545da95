WITH landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM post_messages
), flagged AS (
  SELECT CAST(floor(epoch_us(msg_ts) / 30000000) AS BIGINT) AS batch_id,
    CASE WHEN NOT coalesce(json_valid(value), false) THEN false
         WHEN json_type(value) <> 'OBJECT' THEN false
         ELSE coalesce(json_type(value, '$.text') = 'VARCHAR', false) END AS readable
  FROM landed
)
SELECT batch_id, make_timestamp(batch_id * 30 * 1000000) AS window_start,
  count(*) AS messages, count(*) FILTER (WHERE readable) AS posts
FROM flagged GROUP BY batch_id
