-- Accepted corpus rows: polarity stripped of surrounding white space is
-- exactly 0, 2 or 4, and the text is not null.
corpus AS (
  SELECT row_id, dataset, TRY_CAST(regexp_replace(polarity, '^\s+|\s+$', '', 'g') AS INTEGER) AS label, text
  FROM corpus_rows
  WHERE regexp_replace(polarity, '^\s+|\s+$', '', 'g') IN ('0', '2', '4') AND text IS NOT NULL
)
