SELECT list_name AS polarity, line_no, line AS word FROM lexicon_lines
