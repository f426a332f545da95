WITH packed AS (
  SELECT phrase || '::' || label AS packed FROM gazetteer
), parts AS (
  SELECT packed, string_split(packed, '::') AS p FROM packed
)
SELECT packed, p[1] AS entity_text, p[2] AS entity_label FROM parts WHERE len(p) = 2
