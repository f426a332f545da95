WITH RECURSIVE landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM post_messages
), objects AS (
  SELECT * FROM landed WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), posts AS (
  SELECT msg_ts FROM objects WHERE json_type(value, '$.text') = 'VARCHAR'
), batches AS (
  SELECT CAST(floor(epoch_us(msg_ts) / 30000000) AS BIGINT) AS batch_id, count(*) AS posts FROM posts GROUP BY 1
), ordered AS (
  SELECT batch_id, posts, row_number() OVER (ORDER BY batch_id) AS rn FROM batches
), walk AS (
  SELECT rn, batch_id, posts, 0 AS cohort_no, posts AS running FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.rn, o.batch_id, o.posts,
    CASE WHEN w.running >= 50 THEN w.cohort_no + 1 ELSE w.cohort_no END,
    CASE WHEN w.running >= 50 THEN o.posts ELSE w.running + o.posts END
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1
), cohort AS (
  SELECT cohort_no, sum(posts) AS cohort_posts, max(batch_id) AS last_batch FROM walk GROUP BY cohort_no
)
SELECT w.batch_id, w.posts, CASE WHEN c.cohort_posts >= 50 THEN c.last_batch END AS cohort_id,
  CAST(c.cohort_posts AS BIGINT) AS cohort_posts
FROM walk w JOIN cohort c USING (cohort_no)
