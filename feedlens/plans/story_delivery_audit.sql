WITH heads AS (
  SELECT poll_id, polled_at, story_ids[1:10] AS head FROM feed_polls WHERE story_ids IS NOT NULL
), listed AS (
  SELECT story_id, count(DISTINCT poll_id) AS polls, min(polled_at) AS first_listed_at
  FROM (SELECT poll_id, polled_at, unnest(head) AS story_id FROM heads) GROUP BY story_id
), fetched AS (
  SELECT f.story_id, count(*) FILTER (f.item IS NOT NULL AND list_contains(h.head, f.story_id)) AS fetches,
    count(*) FILTER (f.item IS NULL) AS failures
  FROM story_fetches f LEFT JOIN heads h USING (poll_id) GROUP BY f.story_id
), landed AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_ts, value FROM story_messages
), parsed AS (
  SELECT msg_ts, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END AS story_id
  FROM landed
), sent AS (
  SELECT story_id, count(*) AS messages, min(msg_ts) AS first_message_at FROM parsed GROUP BY story_id
)
SELECT story_id, coalesce(polls, 0) AS polls, coalesce(fetches, 0) AS fetches, coalesce(failures, 0) AS failures,
  coalesce(messages, 0) AS messages, first_listed_at, first_message_at,
  CASE WHEN messages > 0 THEN 'published' WHEN fetches > 0 THEN 'not published' WHEN polls > 0 THEN 'not fetched'
    ELSE 'not listed' END AS state
FROM listed FULL JOIN fetched USING (story_id) FULL JOIN sent USING (story_id)
WHERE story_id IS NOT NULL
