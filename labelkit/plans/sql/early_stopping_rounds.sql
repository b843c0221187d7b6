-- Early-stop round (patience 20, from round 32) and best round per run.
WITH h AS (SELECT DISTINCT ON (run_id, round) run_id, round, val_loss FROM training_log ORDER BY run_id, round),
p AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM h),
i AS (SELECT *, val_loss IS NOT NULL AND (prev IS NULL OR val_loss < prev) AS imp FROM p),
w AS (SELECT *, count(*) FILTER (WHERE imp) OVER (PARTITION BY run_id ORDER BY round RANGE BETWEEN 19 PRECEDING AND CURRENT ROW) AS recent FROM i),
s AS (SELECT run_id, count(*)::INTEGER AS rounds, min(round) FILTER (WHERE round >= 32 AND recent = 0)::INTEGER AS stop_round FROM w GROUP BY 1)
SELECT s.run_id, s.rounds, s.stop_round,
  max(w.round) FILTER (WHERE w.imp AND (s.stop_round IS NULL OR w.round <= s.stop_round))::INTEGER AS best_round,
  arg_max(w.val_loss, w.round) FILTER (WHERE w.imp AND (s.stop_round IS NULL OR w.round <= s.stop_round)) AS best_val_loss
FROM s JOIN w USING (run_id) GROUP BY s.run_id, s.rounds, s.stop_round
