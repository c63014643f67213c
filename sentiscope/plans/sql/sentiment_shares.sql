WITH {{stored_posts}},
slices AS (
  SELECT analysis_id, 'Unprocessed' AS slice, total - processed AS rows, total - processed + positive + negative AS whole FROM counts
  UNION ALL SELECT analysis_id, 'Positive', positive, total - processed + positive + negative FROM counts
  UNION ALL SELECT analysis_id, 'Negative', negative, total - processed + positive + negative FROM counts
)
SELECT analysis_id, slice, rows,
       CASE WHEN whole > 0 THEN CAST(printf('%.1f', rows * 100 / whole) AS DOUBLE) END AS pct
FROM slices
