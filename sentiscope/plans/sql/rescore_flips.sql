WITH {{stored_posts}},
versions AS (
  SELECT w.analysis_id, w.post_id, w.run_id, w.batch_id, max(w.sentiment) AS sentiment
  FROM score_writes w JOIN stored_posts p USING (analysis_id, post_id)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analysis_id, post_id ORDER BY run_id DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY analysis_id, post_id) AS versions
  FROM versions
)
SELECT c.analysis_id, c.post_id, p.sentiment AS previous, c.sentiment AS current,
       p.run_id AS previous_run, c.run_id AS current_run, c.versions
FROM ranked c JOIN ranked p ON c.analysis_id = p.analysis_id AND c.post_id = p.post_id AND c.rn = 1 AND p.rn = 2
WHERE c.sentiment <> p.sentiment
