WITH {{stored_posts}},
tags AS (
  SELECT DISTINCT analysis_id, post_id, lower(unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1))) AS tag
  FROM stored_posts
),
tag_counts AS (SELECT analysis_id, tag, count(*) AS posts FROM tags GROUP BY analysis_id, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY analysis_id ORDER BY posts DESC, tag ASC) AS rank FROM tag_counts)
SELECT analysis_id, rank::INTEGER AS rank, tag, posts FROM ranked WHERE rank <= 10
