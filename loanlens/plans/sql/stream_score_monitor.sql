-- Volume, predicted default rate and mean probability per scored month and model, reruns once.
SELECT snapshot_date, model_name, max(training_date) AS training_date, count(*) AS n_predictions,
       round(avg(prediction), 4) AS predicted_default_rate, CAST(round(avg(CAST(probability AS DECIMAL(18, 4))), 4) AS DOUBLE) AS mean_probability
FROM (SELECT DISTINCT customer_id, loan_id, snapshot_date, prediction, probability, model_name, training_date FROM loan_scores)
GROUP BY 1, 2
