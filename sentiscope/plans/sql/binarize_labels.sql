WITH {{corpus}}
SELECT row_id, dataset, CAST(label = 4 AS INTEGER) AS binary_label, text FROM corpus WHERE label IN (0, 4)
