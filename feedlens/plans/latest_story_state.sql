WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM story_fetches WHERE item IS NOT NULL
), attempts AS (
  SELECT story_id, count(*) AS fetches FROM story_fetches GROUP BY story_id
)
SELECT r.story_id, r.item.title AS title, r.item.url AS url, r.item.score AS score, r.item."by" AS "by",
  r.item."type" AS "type", r.item.dead AS dead, r.fetched_at AS last_fetched_at, a.fetches
FROM ranked r JOIN attempts a USING (story_id) WHERE r.rn = 1
