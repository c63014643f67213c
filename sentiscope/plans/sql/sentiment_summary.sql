WITH {{stored_posts}},
pct AS (
  SELECT *,
         CASE WHEN processed > 0 THEN printf('%.1f', positive * 100 / processed) END AS pos_text,
         CASE WHEN processed > 0 THEN printf('%.1f', negative * 100 / processed) END AS neg_text
  FROM counts
)
SELECT analysis_id, total, processed, positive, negative,
       CAST(pos_text AS DOUBLE) AS positive_pct, CAST(neg_text AS DOUBLE) AS negative_pct,
       CASE WHEN processed > 0 THEN
         'Total: ' || total || ' ' || chr(10) || ' Processed = ' || processed || ' ' || chr(10) ||
         ' Positive = ' || positive || ' - ' || pos_text || ' % ' || chr(10) ||
         ' Negative: ' || negative || ' - ' || neg_text || ' %' END AS summary
FROM pct
