WITH landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM story_messages
), flagged AS (
  SELECT *, coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false) AS parsed FROM landed
), decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, parsed,
    CASE WHEN parsed AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS id,
    CASE WHEN parsed AND json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
    CASE WHEN parsed AND json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END AS url,
    CASE WHEN parsed AND json_type(value, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.score') AS INTEGER) END AS score,
    CASE WHEN parsed AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.timestamp') AS BIGINT) END AS timestamp,
    CASE WHEN parsed AND json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text
  FROM flagged
)
SELECT * FROM decoded
