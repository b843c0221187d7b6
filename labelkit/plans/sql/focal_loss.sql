-- Focal loss with gamma 2 per run.
WITH ex AS (SELECT DISTINCT ON (run_id, example_id) * FROM scored_rows ORDER BY run_id, example_id),
l AS (SELECT run_id, label_id, len(logits) AS k,
        list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) AS lse,
        list_avg(logits) AS mean_score, logits[label_id + 1] AS s_y FROM ex),
r AS (SELECT run_id, label_id, k, lse - s_y AS loss, lse - mean_score AS mean_nll, exp(-(lse - s_y)) AS p_y FROM l)
SELECT run_id, count(*)::BIGINT AS examples, avg((1 - p_y) ^ 2 * loss) AS mean_focal, sum((1 - p_y) ^ 2 * loss) AS sum_focal FROM r GROUP BY 1
