-- One outcome per customer among labels known at 2024-12-01: earliest month, smallest loan, label 1 first.
SELECT customer_id, loan_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, snapshot_date
FROM silver_ledger_lines WHERE mob = 6 AND snapshot_date <= DATE '2024-12-01'
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY snapshot_date, loan_id, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END DESC) = 1
