-- Errors of each model version against defaults known at 2024-12-01, by the customer's age group and occupation.
, labels AS (
  SELECT customer_id, loan_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label
  FROM silver_ledger_lines WHERE mob = 6 AND snapshot_date <= DATE '2024-12-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date, loan_id, label DESC) = 1
), predictions AS (
  SELECT DISTINCT * EXCLUDE (scored_at) FROM loan_scores
), customers AS (
  SELECT * FROM attribute_rows
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
                             ORDER BY ingested_at DESC, age DESC NULLS LAST, occupation DESC NULLS LAST) = 1
), matched AS (
  SELECT p.model_name, p.training_date, p.prediction, l.label, c.age, c.occupation
  FROM (SELECT *, bool_or(loan_id IS NOT NULL) OVER (PARTITION BY snapshot_date) AS by_loan FROM predictions) p
  JOIN labels l ON l.customer_id = p.customer_id AND (NOT by_loan OR l.loan_id = p.loan_id)
  LEFT JOIN customers c ON c.customer_id = p.customer_id AND c.snapshot_date = p.snapshot_date
), members AS (
  SELECT *, 'age' AS dimension, coalesce(CAST(age // 10 * 10 AS VARCHAR), 'unknown') AS group_value FROM matched
  UNION ALL SELECT *, 'occupation', coalesce(occupation, 'unknown') FROM matched
)
SELECT model_name, training_date, dimension, group_value, count(*) AS n,
       round(avg(prediction), 4) AS predicted_rate, round(avg(label), 4) AS default_rate,
       round(avg(prediction) FILTER (label = 0), 4) AS false_positive_rate,
       round(avg(1 - prediction) FILTER (label = 1), 4) AS false_negative_rate
FROM members GROUP BY ALL
