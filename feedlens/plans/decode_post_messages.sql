WITH landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM post_messages
), objects AS (
  SELECT * FROM landed
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), posts AS (
  SELECT msg_partition, msg_offset, msg_ts,
    CASE WHEN json_type(value, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN json_extract_string(value, '$.id') END AS id,
    CASE WHEN json_type(value, '$.subreddit') = 'VARCHAR' THEN json_extract_string(value, '$.subreddit') END AS subreddit,
    CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
    CASE WHEN json_type(value, '$.selftext') = 'VARCHAR' THEN json_extract_string(value, '$.selftext') END AS selftext,
    CASE WHEN json_type(value, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.score') AS INTEGER) END AS score,
    json_extract_string(value, '$.text') AS text,
    CASE WHEN json_type(value, '$.ingested_at') = 'VARCHAR' THEN json_extract_string(value, '$.ingested_at') END AS ingested_at
  FROM objects
  WHERE json_type(value, '$.text') = 'VARCHAR'
)
SELECT * FROM posts
