WITH {{corpus}},
acc AS (
  SELECT dataset, count(*) AS accepted, count(*) FILTER (WHERE label = 0) AS negative,
         count(*) FILTER (WHERE label = 2) AS neutral, count(*) FILTER (WHERE label = 4) AS positive
  FROM corpus GROUP BY dataset
)
SELECT r.dataset, r.rows, coalesce(a.accepted, 0) AS accepted, coalesce(a.negative, 0) AS negative,
       coalesce(a.neutral, 0) AS neutral, coalesce(a.positive, 0) AS positive
FROM (SELECT dataset, count(*) AS rows FROM corpus_rows GROUP BY dataset) r
LEFT JOIN acc a ON a.dataset IS NOT DISTINCT FROM r.dataset
