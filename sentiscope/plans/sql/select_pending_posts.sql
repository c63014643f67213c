WITH {{stored_posts}}
SELECT analysis_id, post_id, text FROM post_bank WHERE sentiment = -2.0
