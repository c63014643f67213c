WITH {{corpus}},
c AS (SELECT CAST(label AS VARCHAR) AS label, count(*) AS rows FROM corpus WHERE dataset = 'train' GROUP BY 1)
SELECT label, rows, (row_number() OVER (ORDER BY rows DESC, label ASC) - 1)::INTEGER AS label_index FROM c
