-- Typed ledger lines with months on book, missed instalments, first missed date and days past due.
SELECT loan_id, customer_id, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt,
       balance, snapshot_date, mob, installments_missed, first_missed_date, dpd
FROM silver_ledger_lines
