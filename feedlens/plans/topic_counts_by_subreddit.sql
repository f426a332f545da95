SELECT subreddit, topic_id, count(*) AS posts FROM stored_topics GROUP BY subreddit, topic_id
