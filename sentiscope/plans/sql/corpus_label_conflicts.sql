WITH {{corpus}}
SELECT text, count(*) AS rows, list_sort(list_distinct(list(label))) AS labels,
       count(*) FILTER (WHERE dataset = 'train') AS train_rows, count(*) FILTER (WHERE dataset = 'test') AS test_rows
FROM corpus GROUP BY text HAVING count(DISTINCT label) >= 2
