WITH listed AS (
  SELECT poll_id, polled_at, unnest(story_ids) AS story_id, unnest(generate_series(1, len(story_ids))) AS pos
  FROM feed_polls WHERE story_ids IS NOT NULL AND len(story_ids) > 0
), per_poll AS (
  SELECT story_id, poll_id, min(polled_at) AS polled_at, min(pos) AS pos FROM listed WHERE story_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY polled_at, poll_id) AS rn,
    count(*) OVER (PARTITION BY story_id) AS polls, min(pos) OVER (PARTITION BY story_id) AS best
  FROM per_poll
)
SELECT story_id, poll_id AS first_poll_id, polled_at AS first_polled_at, CAST(pos AS INTEGER) AS first_pos, polls,
  best <= 10 AS in_head
FROM ranked WHERE rn = 1
