-- One record per run and round.
SELECT DISTINCT ON (run_id, round) run_id, round, train_loss, train_acc, val_loss, val_acc FROM training_log ORDER BY run_id, round
