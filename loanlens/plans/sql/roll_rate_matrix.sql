-- Transitions between delinquency buckets from month on book k to k + 1 (k = 1 to 9).
, kept AS (
  SELECT loan_id, mob, dpd FROM silver_ledger_lines WHERE mob BETWEEN 1 AND 10
  QUALIFY row_number() OVER (PARTITION BY loan_id, mob
                             ORDER BY ingested_at DESC NULLS LAST, overdue_amt DESC, dpd DESC NULLS LAST) = 1
), bucketed AS (
  SELECT loan_id, mob, CASE WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
                            WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS b
  FROM kept WHERE dpd IS NOT NULL
), moves AS (
  SELECT f.b AS from_bucket, t.b AS to_bucket
  FROM bucketed f JOIN bucketed t ON f.loan_id = t.loan_id AND t.mob = f.mob + 1
  WHERE f.mob BETWEEN 1 AND 9
)
SELECT from_bucket, to_bucket, count(*) AS n,
       round(count(*) / sum(count(*)) OVER (PARTITION BY from_bucket), 4) AS share
FROM moves GROUP BY 1, 2
