-- Confused pairs of classes per run, ranked by errors.
WITH ex AS (SELECT DISTINCT run_id, example_id, label_id, prediction FROM scored_rows),
pairs AS (SELECT run_id, label_id, prediction, count(*)::BIGINT AS errors FROM ex WHERE label_id <> prediction GROUP BY ALL),
classes AS (SELECT run_id, label_id, count(*) AS total FROM ex GROUP BY ALL)
SELECT run_id, label_id, prediction, errors, errors / sum(errors) OVER (PARTITION BY run_id) AS error_share,
  errors / total AS class_share,
  row_number() OVER (PARTITION BY run_id ORDER BY errors DESC, label_id, prediction)::INTEGER AS rank
FROM pairs JOIN classes USING (run_id, label_id)
