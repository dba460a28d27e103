-- The registry version in force at 2024-12-01.
SELECT training_date, model_name, n_features, feature_cols, metrics.auc AS auc, saved_at
FROM model_versions WHERE training_date <= DATE '2024-12-01'
ORDER BY training_date DESC, saved_at DESC LIMIT 1
