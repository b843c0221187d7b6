-- Five smallest and five largest true classes per run.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id), pc AS (SELECT run_id, label_id, count(*)::BIGINT AS total, count(*) FILTER (WHERE label_id = prediction)::BIGINT AS correct,
  count(*) FILTER (WHERE label_id = prediction)::DOUBLE / count(*) AS accuracy FROM ex GROUP BY 1, 2)
SELECT * FROM (SELECT run_id, 'smallest' AS side, row_number() OVER (PARTITION BY run_id ORDER BY total, label_id)::INTEGER AS rank, label_id, total AS support, accuracy FROM pc) WHERE rank <= 5
UNION ALL SELECT * FROM (SELECT run_id, 'largest', row_number() OVER (PARTITION BY run_id ORDER BY total DESC, label_id)::INTEGER AS rank, label_id, total, accuracy FROM pc) WHERE rank <= 5
