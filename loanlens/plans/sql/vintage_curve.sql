-- Share of loans 30+ days past due per origination month and month on book 1 to 10.
, kept AS (
  SELECT * FROM silver_ledger_lines WHERE mob BETWEEN 1 AND 10
  QUALIFY row_number() OVER (PARTITION BY loan_id, mob ORDER BY ingested_at DESC, overdue_amt DESC, loan_start_date DESC NULLS LAST, dpd DESC NULLS LAST) = 1
)
SELECT date_trunc('month', loan_start_date)::DATE AS cohort_month, mob,
       count(DISTINCT loan_id) AS n_loans,
       count(*) FILTER (WHERE dpd >= 30) AS n_30plus,
       round(count(*) FILTER (WHERE dpd >= 30) / count(DISTINCT loan_id), 4) AS share
FROM kept GROUP BY 1, 2
