SELECT story_id, count(*) AS attempts, count(*) FILTER (WHERE item IS NULL) AS failures,
  count(*) FILTER (WHERE item IS NOT NULL) AS successes, min(fetched_at) AS first_attempt_at,
  min(fetched_at) FILTER (WHERE item IS NOT NULL) AS first_success_at
FROM story_fetches GROUP BY story_id
