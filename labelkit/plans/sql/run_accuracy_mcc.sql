-- Accuracy and multiclass MCC per run.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id),
t AS (SELECT run_id, label_id AS k, count(*)::DOUBLE AS t FROM ex GROUP BY 1, 2),
p AS (SELECT run_id, prediction AS k, count(*)::DOUBLE AS p FROM ex GROUP BY 1, 2),
m AS (SELECT run_id, sum(coalesce(p, 0) * coalesce(t, 0)) AS pt, sum(coalesce(p, 0) ^ 2) AS pp, sum(coalesce(t, 0) ^ 2) AS tt
      FROM t FULL JOIN p USING (run_id, k) GROUP BY 1),
c AS (SELECT run_id, count(*)::DOUBLE AS s, count(*) FILTER (WHERE label_id = prediction)::DOUBLE AS c FROM ex GROUP BY 1)
SELECT run_id, s::BIGINT AS examples, c::BIGINT AS correct, c / s AS accuracy,
  CASE WHEN (s * s - pp) * (s * s - tt) > 0 THEN (c * s - pt) / sqrt((s * s - pp) * (s * s - tt)) ELSE 0.0 END AS mcc
FROM c JOIN m USING (run_id)
