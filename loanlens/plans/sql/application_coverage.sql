-- Applications (a customer and a month) by how far they got, per month.
, seen AS (
  SELECT customer_id, snapshot_date AS application_date, 'attributes' AS part FROM attribute_rows
  UNION ALL SELECT customer_id, CAST(snapshot_date AS DATE), 'financials' FROM fin_feed
  WHERE regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
  UNION ALL SELECT customer_id, snapshot_date, 'score' FROM loan_scores
  UNION ALL SELECT customer_id, loan_start_date, CASE WHEN mob = 6 THEN 'label' ELSE 'loan' END FROM silver_ledger_lines
  WHERE loan_start_date IS NOT NULL
), applications AS (
  SELECT customer_id, application_date, bool_or(part = 'attributes') AS has_attributes, bool_or(part = 'financials') AS has_financials,
         bool_or(part = 'score') AS has_score, bool_or(part IN ('loan', 'label')) AS has_loan, bool_or(part = 'label') AS has_label
  FROM seen GROUP BY ALL
)
SELECT application_date, has_attributes, has_financials, has_score, has_loan, has_label, count(*) AS n_applications
FROM applications GROUP BY ALL
