WITH {{stored_posts}}
SELECT analysis_id, post_id, raw_json, text, received_at, delivery_id FROM stored_posts
