WITH {{vectors}}
SELECT word, vector, line_no FROM vectors
