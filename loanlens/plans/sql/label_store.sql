-- One label per ledger line at six months on book: 1 when 30+ days past due.
SELECT loan_id, customer_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM silver_ledger_lines WHERE mob = 6
