-- Probabilities against defaults known at 2024-12-01, per model version and tenth of the probability.
, labels AS (
  SELECT customer_id, loan_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label
  FROM silver_ledger_lines WHERE mob = 6 AND snapshot_date <= DATE '2024-12-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date, loan_id, label DESC) = 1
), predictions AS (
  SELECT DISTINCT * EXCLUDE (scored_at) FROM loan_scores
), matched AS (
  SELECT p.*, l.label, least(floor(10 * probability), 9) AS band
  FROM (SELECT *, bool_or(loan_id IS NOT NULL) OVER (PARTITION BY snapshot_date) AS by_loan FROM predictions) p
  JOIN labels l ON l.customer_id = p.customer_id AND (NOT by_loan OR l.loan_id = p.loan_id)
  WHERE probability BETWEEN 0 AND 1
), bands AS (
  SELECT model_name, training_date, CAST(band AS INTEGER) AS band, count(*) AS n, avg(probability) AS p, avg(label) AS d, sum(label) AS defaults
  FROM matched GROUP BY ALL
)
SELECT model_name, training_date, band, n, round(p, 4) AS mean_probability, round(d, 4) AS default_rate,
       round(sum(defaults) OVER (PARTITION BY model_name, training_date ORDER BY band DESC)
             / nullif(sum(defaults) OVER (PARTITION BY model_name, training_date), 0), 4) AS captured
FROM bands
