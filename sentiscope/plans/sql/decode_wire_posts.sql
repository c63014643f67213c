WITH {{frames}}
SELECT source, first_seq, analysis_id, post_id, text FROM decoded
