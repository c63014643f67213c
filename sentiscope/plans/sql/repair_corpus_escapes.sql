-- Literal Turkish letter escapes decoded, literal backslash-n to a space,
-- any other backslash-u deleted with up to four characters after it.
SELECT row_id,
  CASE WHEN strpos(text, '\') = 0 THEN text ELSE
    regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, '\u00e7', 'ç'), '\u00c7', 'Ç'), '\u011f', 'ğ'), '\u011e', 'Ğ'), '\u0131', 'ı'), '\u0130', 'İ'), '\u00f6', 'ö'), '\u00d6', 'Ö'), '\u015f', 'ş'), '\u015e', 'Ş'), '\u00fc', 'ü'), '\u00dc', 'Ü'), '\n', ' '), '\\u.{0,4}', '', 'gs')
  END AS text
FROM corpus_rows WHERE text IS NOT NULL
