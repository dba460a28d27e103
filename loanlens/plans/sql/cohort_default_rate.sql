-- Default rate at six months on book (30+ days past due) per origination month, one line per loan.
, kept AS (
  SELECT * FROM silver_ledger_lines WHERE mob = 6
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC, overdue_amt DESC, loan_start_date DESC NULLS LAST, dpd DESC NULLS LAST) = 1
)
SELECT date_trunc('month', loan_start_date)::DATE AS cohort_month,
       count(DISTINCT loan_id) AS n_loans,
       count(*) FILTER (WHERE dpd >= 30) AS n_defaults,
       round(count(*) FILTER (WHERE dpd >= 30) / count(DISTINCT loan_id), 4) AS default_rate
FROM kept GROUP BY 1
