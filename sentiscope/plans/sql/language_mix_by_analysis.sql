WITH objects AS (
  SELECT analysis_id, json_extract_string(payload, '$.id_str') AS post_id,
         CASE WHEN json_type(payload::JSON, '$.lang') = 'VARCHAR' THEN json_extract_string(payload, '$.lang') END AS lang
  FROM feed_messages
  WHERE CASE WHEN json_valid(payload) THEN
          json_type(payload::JSON) = 'OBJECT' AND coalesce(json_type(payload::JSON, '$.id_str') = 'VARCHAR', false)
        ELSE false END
)
SELECT analysis_id, lang, count(*) AS deliveries, count(DISTINCT post_id) AS posts, coalesce(lang = 'en', false) AS kept
FROM objects GROUP BY analysis_id, lang
