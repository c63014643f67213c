WITH {{stored_posts}}
SELECT row_number() OVER (ORDER BY received_at, delivery_id)::INTEGER AS position,
       analysis_id, post_id, text, received_at
FROM stored_posts ORDER BY received_at, delivery_id LIMIT 20
