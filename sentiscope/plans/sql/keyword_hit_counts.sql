WITH {{stored_posts}}, {{analyses}}, {{keywords}},
posts AS (
  SELECT analysis_id, post_id,
         list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM stored_posts
),
names AS (SELECT DISTINCT analysis_id, phrase, ws FROM phrases),
hits AS (
  SELECT n.analysis_id, n.phrase, p.post_id FROM names n JOIN posts p
    ON p.analysis_id = n.analysis_id AND list_has_all(p.words, n.ws)
),
unmatched AS (
  SELECT analysis_id, count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM hits h WHERE h.analysis_id = posts.analysis_id)) AS unmatched
  FROM posts GROUP BY analysis_id
)
SELECT n.analysis_id, n.phrase,
       (SELECT count(DISTINCT h.post_id) FROM hits h WHERE h.analysis_id = n.analysis_id AND h.phrase = n.phrase) AS posts,
       u.unmatched
FROM (SELECT DISTINCT analysis_id, phrase FROM names) n JOIN unmatched u USING (analysis_id)
