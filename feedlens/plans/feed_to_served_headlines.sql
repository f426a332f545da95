WITH heads AS (
  SELECT poll_id, story_ids[1:10] AS head FROM feed_polls WHERE story_ids IS NOT NULL
), qualifying AS (
  SELECT f.* FROM story_fetches f JOIN heads h USING (poll_id)
  WHERE f.item IS NOT NULL AND list_contains(h.head, f.story_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY fetched_at, fetch_id) AS rn FROM qualifying
), lines AS (
  SELECT coalesce(item.title, '') AS title, coalesce(item.url, '') AS url, coalesce(item.time::VARCHAR, '') AS time
  FROM ranked WHERE rn = 1 AND story_id IS NOT NULL
), cleaned AS (
  SELECT *, lower(regexp_replace(title, '[^a-zA-Z \t\n\v\f\r]', '', 'g')) AS clean_title FROM lines
)
SELECT *, CASE WHEN regexp_matches(clean_title, 'good|great|excellent|success|win|growth') THEN 'positive'
               WHEN regexp_matches(clean_title, 'bad|fail|error|crash|issue|down|bug') THEN 'negative'
               ELSE 'neutral' END AS sentiment
FROM cleaned
