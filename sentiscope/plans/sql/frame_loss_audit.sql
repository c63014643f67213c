WITH {{frames}},
per_source AS (
  SELECT source, any_value(analysis_id) AS analysis_id, count(*) AS lines,
         count(*) FILTER (WHERE line = '') AS empty_lines
  FROM wire_lines GROUP BY source
),
framed AS (SELECT source, count(*) AS framed_lines FROM members GROUP BY source),
nframes AS (SELECT source, count(*) AS frames FROM frames GROUP BY source),
nposts AS (SELECT source, count(*) AS posts FROM decoded GROUP BY source)
SELECT p.source, p.analysis_id, p.lines, p.empty_lines,
       coalesce(f.framed_lines, 0) AS framed_lines,
       p.lines - p.empty_lines - coalesce(f.framed_lines, 0) AS dropped_lines,
       coalesce(n.frames, 0) AS frames, coalesce(d.posts, 0) AS posts,
       coalesce(n.frames, 0) - coalesce(d.posts, 0) AS bad_id_frames
FROM per_source p LEFT JOIN framed f USING (source) LEFT JOIN nframes n USING (source) LEFT JOIN nposts d USING (source)
