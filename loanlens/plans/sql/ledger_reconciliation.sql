-- Ledger lines whose balance or arrears do not follow from the line dated the same day of the month before.
, kept AS (
  SELECT * FROM silver_ledger_lines
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
                             ORDER BY ingested_at DESC, overdue_amt DESC, balance DESC, paid_amt DESC, due_amt DESC) = 1
), checked AS (
  SELECT l.loan_id, l.snapshot_date, l.balance, greatest(e.balance - l.paid_amt, 0) AS expected_balance,
         l.overdue_amt, greatest(e.overdue_amt + l.due_amt - l.paid_amt, 0) AS expected_overdue
  FROM kept l JOIN kept e ON e.loan_id = l.loan_id AND day(e.snapshot_date) = day(l.snapshot_date)
   AND 12 * year(e.snapshot_date) + month(e.snapshot_date) + 1 = 12 * year(l.snapshot_date) + month(l.snapshot_date)
)
SELECT * FROM checked WHERE abs(balance - expected_balance) > 0.005 OR abs(overdue_amt - expected_overdue) > 0.005
