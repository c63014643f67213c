WITH {{frames}}
SELECT source, first_seq, last_seq, analysis_id, frame FROM frames
