WITH {{stored_posts}}, {{analyses}}, {{keywords}},
bank_words AS (
  SELECT analysis_id, post_id, sentiment,
         list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM post_bank
),
names AS (SELECT DISTINCT analysis_id, phrase, ws FROM phrases)
SELECT n.analysis_id, n.phrase, count(*) AS posts,
       count(*) FILTER (WHERE p.sentiment = 1.0) AS positive,
       count(*) FILTER (WHERE p.sentiment = 0.0) AS negative,
       count(*) FILTER (WHERE p.sentiment = -2.0) AS pending
FROM names n JOIN bank_words p ON p.analysis_id = n.analysis_id AND list_has_all(p.words, n.ws)
GROUP BY n.analysis_id, n.phrase
