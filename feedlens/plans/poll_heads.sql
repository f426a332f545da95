SELECT poll_id, polled_at, CAST(unnest(generate_series(1, least(len(story_ids), 10))) AS INTEGER) AS pos,
  unnest(story_ids[1:10]) AS story_id
FROM feed_polls WHERE story_ids IS NOT NULL AND len(story_ids) > 0
