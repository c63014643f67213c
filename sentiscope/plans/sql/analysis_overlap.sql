WITH {{stored_posts}},
sizes AS (SELECT analysis_id, count(*) AS n FROM stored_posts GROUP BY analysis_id),
shared AS (
  SELECT a.analysis_id AS analysis_a, b.analysis_id AS analysis_b, count(*) AS shared
  FROM stored_posts a JOIN stored_posts b ON a.post_id = b.post_id AND a.analysis_id < b.analysis_id
  GROUP BY ALL
)
SELECT s.analysis_a, s.analysis_b, s.shared, sa.n AS a_posts, sb.n AS b_posts,
       s.shared / (sa.n + sb.n - s.shared) AS jaccard
FROM shared s JOIN sizes sa ON sa.analysis_id = s.analysis_a JOIN sizes sb ON sb.analysis_id = s.analysis_b
