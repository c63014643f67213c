WITH {{corpus}}
SELECT row_id, dataset, label, text FROM corpus
