-- Words: maximal runs of letters and digits, lower-cased. Phrases: keyword
-- entries of the analysis table with at least one word.
phrases AS (
  SELECT DISTINCT analysis_id,
         array_to_string(list_transform(regexp_extract_all(k, '[\p{L}\p{Nd}]+'), lambda w: lower(w)), ' ') AS phrase,
         list_sort(list_distinct(list_transform(regexp_extract_all(k, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS ws
  FROM analysis_table, unnest(keywords) AS t(k)
  WHERE len(regexp_extract_all(k, '[\p{L}\p{Nd}]+')) > 0
)
