WITH landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, value FROM story_messages
), lines AS (
  SELECT msg_partition, msg_offset,
    CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') ELSE '' END AS title,
    CASE WHEN json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') ELSE '' END AS url
  FROM landed WHERE coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false)
), items AS (
  SELECT DISTINCT coalesce(item.title, '') AS title, coalesce(item.url, '') AS url, item.time AS created
  FROM story_fetches WHERE item IS NOT NULL AND item.time IS NOT NULL
), matched AS (
  SELECT l.*, (SELECT count(*) FROM items i WHERE i.title = l.title AND i.url = l.url AND l.title || l.url <> '') AS times,
    (SELECT min(created) FROM items i WHERE i.title = l.title AND i.url = l.url) AS created
  FROM lines l
)
SELECT msg_partition, msg_offset, title, url, CASE WHEN times = 1 THEN created::VARCHAR ELSE '' END AS time,
  CASE times WHEN 0 THEN 'unmatched' WHEN 1 THEN 'restored' ELSE 'ambiguous' END AS status
FROM matched
