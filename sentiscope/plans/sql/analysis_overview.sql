WITH {{stored_posts}}, {{analyses}},
last AS (SELECT analysis_id, max(received_at) AS last_received FROM stored_posts GROUP BY analysis_id)
SELECT a.analysis_id, a.name, a.status, a.keywords,
       coalesce(c.total, 0) AS total, coalesce(c.processed, 0) AS processed,
       coalesce(c.positive, 0) AS positive, coalesce(c.negative, 0) AS negative, l.last_received
FROM analysis_table a LEFT JOIN counts c USING (analysis_id) LEFT JOIN last l USING (analysis_id)
