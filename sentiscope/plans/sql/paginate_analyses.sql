WITH {{analyses}}
SELECT 1 AS page_no, position::INTEGER AS position, analysis_id, name, status FROM (
  SELECT row_number() OVER (ORDER BY created_at, analysis_id) AS position, * FROM analysis_table
) WHERE position <= 5
