-- Correct, total and accuracy per run and true class.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id), pc AS (SELECT run_id, label_id, count(*)::BIGINT AS total, count(*) FILTER (WHERE label_id = prediction)::BIGINT AS correct,
  count(*) FILTER (WHERE label_id = prediction)::DOUBLE / count(*) AS accuracy FROM ex GROUP BY 1, 2)
SELECT * FROM pc
