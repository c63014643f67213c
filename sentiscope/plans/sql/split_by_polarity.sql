WITH {{corpus}}
SELECT row_id, dataset, CASE label WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 4 THEN 'positive' END AS polarity, text
FROM corpus
