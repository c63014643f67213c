WITH {{stored_posts}},
valid AS (SELECT * FROM report_requests WHERE kind IN ('text', 'pie')),
post_state AS (
  SELECT r.report_id, p.post_id,
         coalesce((SELECT arg_max(w.sentiment, {'r': w.run_id, 'b': w.batch_id}) FROM score_writes w
                   WHERE w.analysis_id = p.analysis_id AND w.post_id = p.post_id AND w.written_at <= r.requested_at),
                  -2.0) AS score
  FROM valid r JOIN stored_posts p ON p.analysis_id = r.analysis_id AND p.received_at <= r.requested_at
),
agg AS (
  SELECT report_id, count(*) AS total, count(*) FILTER (WHERE score >= 0) AS processed,
         count(*) FILTER (WHERE score = 1.0) AS positive, count(*) FILTER (WHERE score = 0.0) AS negative
  FROM post_state GROUP BY report_id
)
SELECT v.report_id, v.analysis_id, v.name, v.kind, v.requested_at AS created_at,
       coalesce(a.total, 0) AS total, coalesce(a.processed, 0) AS processed,
       coalesce(a.positive, 0) AS positive, coalesce(a.negative, 0) AS negative
FROM valid v LEFT JOIN agg a USING (report_id)
