-- Whether each scored (month, model, training date) is the registry version in force that month.
, groups AS (
  SELECT snapshot_date, model_name, training_date, count(*) AS n_rows
  FROM (SELECT DISTINCT customer_id, loan_id, snapshot_date, prediction, probability, model_name, training_date FROM loan_scores)
  GROUP BY 1, 2, 3
), expected AS (
  SELECT g.snapshot_date, v.model_name AS expected_model, v.training_date AS expected_training_date
  FROM (SELECT DISTINCT snapshot_date FROM groups) g
  LEFT JOIN model_versions v ON v.training_date <= g.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY g.snapshot_date ORDER BY v.training_date DESC, v.saved_at DESC) = 1
)
SELECT g.snapshot_date, g.model_name, g.training_date, g.n_rows, e.expected_model, e.expected_training_date,
       coalesce(g.model_name = e.expected_model AND g.training_date = e.expected_training_date, false) AS matches
FROM groups g LEFT JOIN expected e USING (snapshot_date)
