WITH cleaned AS (
  SELECT line_no, lower(regexp_replace(title, '[^a-zA-Z \t\n\v\f\r]', '', 'g')) AS clean_title
  FROM headlines
), worded AS (
  SELECT line_no, clean_title, regexp_extract_all(clean_title, '[^ \t\n\v\f\r]+') AS ws FROM cleaned
)
SELECT line_no, clean_title,
  CASE WHEN len(list_intersect(ws, ['good','great','excellent','success','win','growth'])) > 0 THEN 'positive'
       WHEN len(list_intersect(ws, ['bad','fail','error','crash','issue','down','bug'])) > 0 THEN 'negative'
       ELSE 'neutral' END AS sentiment
FROM worded
