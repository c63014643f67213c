WITH {{stored_posts}}, {{analyses}}, {{keywords}},
posts AS (
  SELECT DISTINCT post_id, text,
         list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM stored_posts
),
sets AS (SELECT DISTINCT analysis_id, ws FROM phrases)
SELECT s.analysis_id, p.post_id, count(DISTINCT s.ws)::INTEGER AS matched_phrases
FROM posts p JOIN sets s ON list_has_all(p.words, s.ws)
GROUP BY s.analysis_id, p.post_id
