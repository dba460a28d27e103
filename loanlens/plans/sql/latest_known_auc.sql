-- Most recent current stored month with an AUC.
SELECT snapshot_date, model_name, training_date, auc FROM stored WHERE auc IS NOT NULL
ORDER BY snapshot_date DESC LIMIT 1
