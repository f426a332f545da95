WITH landed AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM post_messages
), objects AS (
  SELECT * FROM landed
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), posts AS (
  SELECT msg_partition, msg_offset, msg_ts,
    CASE WHEN json_type(value, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN json_extract_string(value, '$.id') END AS id,
    CASE WHEN json_type(value, '$.subreddit') = 'VARCHAR' THEN json_extract_string(value, '$.subreddit') END AS subreddit,
    CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
    CASE WHEN json_type(value, '$.selftext') = 'VARCHAR' THEN json_extract_string(value, '$.selftext') END AS selftext,
    CASE WHEN json_type(value, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.score') AS INTEGER) END AS score,
    json_extract_string(value, '$.text') AS text,
    CASE WHEN json_type(value, '$.ingested_at') = 'VARCHAR' THEN json_extract_string(value, '$.ingested_at') END AS ingested_at
  FROM objects
  WHERE json_type(value, '$.text') = 'VARCHAR'
)
, cleaned AS (
  SELECT *, trim(regexp_replace(
      regexp_replace(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))),
        'http[^\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
      '[^a-z]+', ' ', 'g')) AS cleaned_text
  FROM posts
), tokenized AS (
  SELECT *, list_filter(CASE WHEN cleaned_text = '' THEN []::VARCHAR[] ELSE string_split(cleaned_text, ' ') END,
                        lambda t: NOT list_contains(stop, t)) AS tokens
  FROM cleaned, (SELECT list(word) AS stop FROM stop_words) AS stop_list
)
, counts AS (
  SELECT msg_partition, msg_offset, term, count(*) AS count
  FROM (SELECT msg_partition, msg_offset, unnest(tokens) AS term FROM tokenized) GROUP BY ALL
), corpus AS (SELECT count(*) AS n FROM tokenized
), idf AS (
  SELECT term, count(*) AS doc_freq,
    CASE WHEN count(*) >= 2 THEN ln(((SELECT n FROM corpus) + 1) / (count(*) + 1)) ELSE 0.0 END AS idf
  FROM counts GROUP BY term
)
SELECT msg_partition, msg_offset, term, count FROM counts
