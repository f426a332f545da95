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
SELECT * FROM processed
