WITH heads AS (
  SELECT poll_id, story_ids[1:10] AS head FROM feed_polls WHERE story_ids IS NOT NULL
), qualifying AS (
  SELECT f.* FROM story_fetches f JOIN heads h USING (poll_id)
  WHERE f.item IS NOT NULL AND list_contains(h.head, f.story_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY fetched_at, fetch_id) AS rn FROM qualifying
)
SELECT story_id AS id, item.title AS title, item.url AS url, item.score AS score, item.time AS timestamp,
  item.title AS text, fetch_id
FROM ranked WHERE rn = 1
