-- Loans whose missed instalments rose in each of their last two ledger months.
, kept AS (
  SELECT * FROM silver_ledger_lines
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
                             ORDER BY ingested_at DESC, overdue_amt DESC, installments_missed DESC, customer_id) = 1
), steps AS (
  SELECT *, lag(installments_missed) OVER by_loan AS before, lag(installments_missed, 2) OVER by_loan AS missed_before,
         lead(snapshot_date) OVER by_loan AS later
  FROM kept WINDOW by_loan AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
SELECT loan_id, customer_id, snapshot_date, installments_missed, missed_before, overdue_amt, dpd
FROM steps WHERE later IS NULL AND installments_missed > before AND before > missed_before
