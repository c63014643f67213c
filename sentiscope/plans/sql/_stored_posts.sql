-- Stored posts: deliveries whose payload is one JSON object with string
-- id_str, text and lang, lang exactly 'en'; per (analysis, post) the
-- delivery with the smallest delivery_id.
accepted AS (
  SELECT analysis_id, delivery_id, received_at, payload,
         json_extract_string(payload, '$.id_str') AS post_id,
         json_extract_string(payload, '$.text') AS text,
         json_extract_string(payload, '$.created_at') AS created_at_text,
         json_extract_string(payload, '$.user.id_str') AS author_id
  FROM feed_messages
  WHERE CASE WHEN json_valid(payload) THEN
          json_type(payload::JSON) = 'OBJECT'
          AND coalesce(json_type(payload::JSON, '$.id_str') = 'VARCHAR', false)
          AND coalesce(json_type(payload::JSON, '$.text') = 'VARCHAR', false)
          AND coalesce(json_type(payload::JSON, '$.lang') = 'VARCHAR', false)
          AND json_extract_string(payload, '$.lang') = 'en'
        ELSE false END
),
stored_posts AS (
  SELECT analysis_id, post_id,
         arg_min(payload, delivery_id) AS raw_json,
         arg_min(text, delivery_id) AS text,
         arg_min(received_at, delivery_id) AS received_at,
         min(delivery_id) AS delivery_id,
         arg_min(created_at_text, delivery_id) AS created_at_text,
         arg_min(author_id, delivery_id) AS author_id
  FROM accepted GROUP BY analysis_id, post_id
),
current_writes AS (
  SELECT analysis_id, post_id,
         arg_max(sentiment, {'run_id': run_id, 'batch_id': batch_id}) AS sentiment,
         max({'run_id': run_id, 'batch_id': batch_id}) AS version
  FROM score_writes GROUP BY analysis_id, post_id
),
post_bank AS (
  SELECT p.*, coalesce(w.sentiment, -2.0) AS sentiment,
         w.version.run_id AS version_run, w.version.batch_id AS version_batch
  FROM stored_posts p LEFT JOIN current_writes w USING (analysis_id, post_id)
),
counts AS (
  SELECT analysis_id, count(*) AS total,
         count(*) FILTER (WHERE sentiment >= 0) AS processed,
         count(*) FILTER (WHERE sentiment = 1.0) AS positive,
         count(*) FILTER (WHERE sentiment = 0.0) AS negative
  FROM post_bank GROUP BY analysis_id
)
