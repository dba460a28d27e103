-- Labels and default rate per observation month (every line at six months on book).
SELECT snapshot_date, count(*) AS n_labels,
       count(*) FILTER (WHERE dpd >= 30) AS n_defaults,
       round(count(*) FILTER (WHERE dpd >= 30) / count(*), 4) AS default_rate
FROM silver_ledger_lines WHERE mob = 6 GROUP BY 1
