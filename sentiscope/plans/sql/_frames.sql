-- Relay frames: a non-empty line belongs to the last opening line at or
-- before it; a group is a frame when its opener also closes, or up to its
-- first later closing line; lines are joined by single spaces.
roles AS (
  SELECT source, seq, analysis_id, line,
         line <> '' AS nonempty,
         line <> '' AND starts_with(line, '<tweet>') AS is_open,
         line <> '' AND ends_with(line, '</tweet>') AS is_close
  FROM wire_lines
),
with_opener AS (
  SELECT *, max(CASE WHEN is_open THEN seq END)
              OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opener
  FROM roles WHERE nonempty
),
bounds AS (
  SELECT source, opener, bool_or(is_open AND is_close) AS self_closed,
         min(CASE WHEN is_close AND NOT is_open THEN seq END) AS close_seq
  FROM with_opener WHERE opener IS NOT NULL GROUP BY source, opener
),
members AS (
  SELECT w.* FROM with_opener w JOIN bounds b USING (source, opener)
  WHERE (b.self_closed AND w.seq = w.opener)
     OR (NOT b.self_closed AND b.close_seq IS NOT NULL AND w.seq <= b.close_seq)
),
frames AS (
  SELECT source, opener AS first_seq, max(seq) AS last_seq, any_value(analysis_id) AS analysis_id,
         string_agg(line, ' ' ORDER BY seq) AS frame
  FROM members GROUP BY source, opener
),
decoded AS (
  SELECT source, first_seq, analysis_id, substr(body, 1, 19) AS post_id, substr(body, 20) AS text
  FROM (SELECT *, replace(replace(frame, '<tweet>', ''), '</tweet>', '') AS body FROM frames)
  WHERE regexp_matches(body, '^[0-9]{19}')
)
