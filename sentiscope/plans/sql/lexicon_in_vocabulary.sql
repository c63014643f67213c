WITH {{vectors}}
SELECT list_name AS polarity, line_no, line AS word FROM lexicon_lines WHERE line IN (SELECT word FROM vectors)
