-- Outstanding balance per month, and the part owed by loans 30 or more days past due; one line per loan and month.
, kept AS (
  SELECT * FROM silver_ledger_lines
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
                             ORDER BY ingested_at DESC, overdue_amt DESC, balance DESC, dpd DESC NULLS LAST) = 1
)
SELECT snapshot_date, count(*) AS n_loans, sum(balance) AS balance,
       coalesce(sum(balance) FILTER (dpd >= 30), 0) AS balance_30plus,
       round(coalesce(sum(balance) FILTER (dpd >= 30), 0) / nullif(sum(balance), 0), 4) AS par30
FROM kept GROUP BY snapshot_date
