WITH cleaned AS (
  SELECT line_no, title, url, time,
         lower(regexp_replace(title, '[^a-zA-Z \t\n\v\f\r]', '', 'g')) AS clean_title
  FROM headlines
), processed AS (
  SELECT line_no, title, url, time, clean_title,
         CASE WHEN regexp_matches(clean_title, 'good|great|excellent|success|win|growth') THEN 'positive'
              WHEN regexp_matches(clean_title, 'bad|fail|error|crash|issue|down|bug') THEN 'negative'
              ELSE 'neutral' END AS sentiment
  FROM cleaned
)
, c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE sentiment = 'positive') AS positive,
    count(*) FILTER (WHERE sentiment = 'negative') AS negative,
    count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
  FROM processed
)
SELECT total, positive, negative, neutral,
  CASE WHEN total = 0 THEN 0 ELSE CAST(round_even(positive / total * 100, 0) AS INTEGER) END AS positive_pct,
  CASE WHEN total = 0 THEN 0 ELSE CAST(round_even(negative / total * 100, 0) AS INTEGER) END AS negative_pct
FROM c
