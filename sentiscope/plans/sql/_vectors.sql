-- Word vectors: header line 1 gives the width; other lines, right-trimmed,
-- split at single spaces into a word and exactly that many decimals.
dims AS (SELECT CAST(string_split(line, ' ')[2] AS INTEGER) AS d FROM vector_lines WHERE line_no = 1),
pieces AS (
  SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS p FROM vector_lines WHERE line_no <> 1
),
good AS (
  SELECT line_no, p[1] AS word, p[2:] AS vals FROM pieces, dims
  WHERE len(p) = d + 1
    AND len(list_filter(p[2:], lambda x: NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 0
),
vectors AS (
  SELECT word, arg_min(list_transform(vals, lambda x: CAST(x AS FLOAT)), line_no) AS vector, min(line_no) AS line_no
  FROM good GROUP BY word
)
