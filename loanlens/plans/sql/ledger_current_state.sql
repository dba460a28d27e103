-- One current row per loan: per line the latest delivery (larger overdue on a tie), then the newest line.
, versions AS (
  SELECT *, count(*) OVER (PARTITION BY loan_id, snapshot_date) AS n_versions
  FROM silver_ledger_lines
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
                             ORDER BY ingested_at DESC NULLS LAST, overdue_amt DESC, customer_id DESC NULLS LAST,
                                      mob DESC, paid_amt DESC, balance DESC, dpd DESC NULLS LAST) = 1
)
SELECT loan_id, customer_id, snapshot_date, mob, paid_amt, overdue_amt, balance, dpd, n_versions
FROM versions QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) = 1
