-- Plain, class-weighted and smoothed cross-entropy per run.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id),
l AS (SELECT run_id, label_id, len(logits) AS k,
        list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) AS lse,
        list_avg(logits) AS mean_score, logits[label_id + 1] AS s_y FROM ex),
r AS (SELECT run_id, label_id, k, lse - s_y AS loss, lse - mean_score AS mean_nll, exp(-(lse - s_y)) AS p_y FROM l),
cls AS (SELECT run_id, unnest(range(max(k))) AS class_id FROM r GROUP BY 1),
n AS (SELECT run_id, label_id AS class_id, count(*) AS n FROM r GROUP BY 1, 2),
raw AS (SELECT cls.run_id, cls.class_id, CASE WHEN n.n > 0 THEN 1 / sqrt(n.n) ELSE 1.0 END AS w FROM cls LEFT JOIN n USING (run_id, class_id)),
w AS (SELECT run_id, class_id, least(w * count(*) OVER (PARTITION BY run_id) / sum(w) OVER (PARTITION BY run_id), 5.0) AS w FROM raw)
SELECT r.run_id, avg(loss) AS plain, sum(w.w * loss) / sum(w.w) AS weighted, avg(0.9 * loss + 0.1 * mean_nll) AS smoothed
FROM r JOIN w ON r.run_id = w.run_id AND r.label_id = w.class_id GROUP BY r.run_id
