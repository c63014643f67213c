WITH {{stored_posts}}
SELECT analysis_id, post_id, text, sentiment, version_run, version_batch FROM post_bank
