-- Silver ledger lines: typed, zero-filled, with months on book and days past due.
silver_ledger_lines AS (
  SELECT *,
         CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS dpd
  FROM (
    SELECT *,
           CASE WHEN installments_missed > 0
                THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM (
      SELECT loan_id, customer_id, TRY_CAST(loan_start_date AS DATE) AS loan_start_date,
             coalesce(CAST(trunc(TRY_CAST(tenure AS DOUBLE)) AS INTEGER), 0) AS tenure,
             coalesce(CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER), 0) AS installment_num,
             coalesce(TRY_CAST(loan_amt AS DOUBLE), 0) AS loan_amt,
             coalesce(TRY_CAST(due_amt AS DOUBLE), 0) AS due_amt,
             coalesce(CAST(trunc(TRY_CAST(installment_num AS DOUBLE)) AS INTEGER), 0) AS mob,
             coalesce(TRY_CAST(overdue_amt AS DOUBLE), 0) AS overdue_amt,
             coalesce(TRY_CAST(paid_amt AS DOUBLE), 0) AS paid_amt,
             coalesce(TRY_CAST(balance AS DOUBLE), 0) AS balance,
             coalesce(CASE WHEN TRY_CAST(due_amt AS DOUBLE) <> 0
                           THEN CAST(ceil(TRY_CAST(overdue_amt AS DOUBLE) / TRY_CAST(due_amt AS DOUBLE)) AS INTEGER) END, 0)
               AS installments_missed,
             CAST(strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date,
             ingested_at
      FROM lms_feed
      WHERE regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
        AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
    )
  )
)
