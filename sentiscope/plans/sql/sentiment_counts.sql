WITH {{stored_posts}}
SELECT analysis_id, total, processed, positive, negative FROM counts
