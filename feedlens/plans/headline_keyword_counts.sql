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
), words AS (
  SELECT line_no, regexp_extract_all(clean_title, '[^ \t\n\v\f\r]+') AS ws FROM processed WHERE clean_title IS NOT NULL
), occ AS (
  SELECT line_no, unnest(ws) AS keyword, unnest(generate_series(0, len(ws) - 1)) AS pos FROM words
), kw AS (
  SELECT line_no, pos, keyword FROM occ
  WHERE length(keyword) >= 5 AND regexp_full_match(keyword, '\p{L}+')
    AND keyword NOT IN ('the','is','in','and','to','of','for','on','with','a','an','by','from','at','as',
      'it','this','that','you','your','we','they','he','she','them','his','her',
      'can','will','just','into','over','more','less','using','show','new','one','two',
      'how','why','what','when','video','app','tool','use','used','via','based',
      'data','news','hn','ask')
)
SELECT keyword, count(*) AS count, min(line_no) AS first_line_no FROM kw GROUP BY keyword
