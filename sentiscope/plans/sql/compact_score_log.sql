WITH versions AS (
  SELECT analysis_id, post_id, run_id, batch_id, max(sentiment) AS sentiment, max(written_at) AS written_at,
         count(*) AS n
  FROM score_writes GROUP BY ALL
)
SELECT analysis_id, post_id,
       arg_max(sentiment, {'run_id': run_id, 'batch_id': batch_id}) AS sentiment,
       max({'run_id': run_id, 'batch_id': batch_id}).run_id AS run_id,
       max({'run_id': run_id, 'batch_id': batch_id}).batch_id AS batch_id,
       arg_max(written_at, {'run_id': run_id, 'batch_id': batch_id}) AS written_at,
       sum(n)::BIGINT AS writes, count(*)::BIGINT AS versions
FROM versions GROUP BY analysis_id, post_id
