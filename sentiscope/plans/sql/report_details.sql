WITH {{stored_posts}}, {{analyses}},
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
SELECT v.report_id, v.name AS report_name,
       strftime(timezone('UTC', v.requested_at), '%-d/%-m/%Y %-H.%-M:%-S') AS report_date,
       v.analysis_id, a.name AS analysis_name, a.method,
       strftime(timezone('UTC', a.started_at), '%-d/%-m/%Y %-H.%-M:%-S') AS start_date,
       strftime(timezone('UTC', a.stopped_at), '%-d/%-m/%Y %-H.%-M:%-S') AS stop_date,
       array_to_string(a.keywords, ', ') AS keywords,
       CASE WHEN a.notes IS NULL THEN NULL ELSE array_to_string(a.notes, ', ') END AS notes,
       coalesce(g.total, 0) AS total, coalesce(g.processed, 0) AS processed,
       coalesce(g.positive, 0) AS positive, coalesce(g.negative, 0) AS negative
FROM valid v JOIN analysis_table a ON a.analysis_id = v.analysis_id LEFT JOIN agg g USING (report_id)
