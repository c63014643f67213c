WITH {{stored_posts}},
timed AS (
  SELECT *, date_trunc('hour', timezone('UTC', try_strptime(substr(created_at_text, 5), '%b %d %H:%M:%S %z %Y'))) AS hour
  FROM post_bank
)
SELECT analysis_id, hour, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 1.0) AS positive,
       count(*) FILTER (WHERE sentiment = 0.0) AS negative,
       count(*) FILTER (WHERE sentiment = -2.0) AS pending
FROM timed GROUP BY analysis_id, hour
