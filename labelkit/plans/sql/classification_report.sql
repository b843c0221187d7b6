-- Precision, recall, F1 and support per run and class.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id),
cls AS (SELECT run_id, unnest(range(max(len(logits)))) AS class_id FROM ex GROUP BY 1),
r AS (
  SELECT c.run_id, c.class_id::INTEGER AS class_id,
    (SELECT count(*) FROM ex WHERE ex.run_id = c.run_id AND label_id = c.class_id) AS support,
    (SELECT count(*) FROM ex WHERE ex.run_id = c.run_id AND prediction = c.class_id) AS predicted,
    (SELECT count(*) FROM ex WHERE ex.run_id = c.run_id AND prediction = c.class_id AND label_id = c.class_id) AS tp
  FROM cls c),
rep AS (
  SELECT run_id, class_id, support::BIGINT AS support, predicted::BIGINT AS predicted,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM r),
report AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM rep)
SELECT * FROM report
