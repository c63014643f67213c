-- The analysis table: comma-split lists kept exactly, status defaulting to New.
analysis_table AS (
  SELECT analysis_id, name, mode, method, string_split(keywords_text, ',') AS keywords,
         CASE WHEN notes_text IS NULL THEN NULL ELSE string_split(notes_text, ',') END AS notes,
         coalesce(status, 'New') AS status, created_at, started_at, stopped_at, updated_at
  FROM analyses
)
