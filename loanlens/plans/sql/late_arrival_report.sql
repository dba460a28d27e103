-- Per feed and valid month: rows, rows more than 14 whole days late, longest delay in days.
, rows_ AS (
  SELECT 'attr' AS feed, snapshot_date, ingested_at FROM attr_feed
  UNION ALL SELECT 'fin', snapshot_date, ingested_at FROM fin_feed
  UNION ALL SELECT 'click', snapshot_date, ingested_at FROM click_feed
  UNION ALL SELECT 'lms', snapshot_date, ingested_at FROM lms_feed
), dated AS (
  SELECT feed, CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS d, ingested_at
  FROM rows_ WHERE regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
)
SELECT feed, d AS snapshot_date, count(*) AS n_rows,
       count(*) FILTER (WHERE floor((epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ))) / 86400) > 14) AS n_late,
       CAST(max(floor((epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ))) / 86400)) AS INTEGER) AS max_delay_days
FROM dated GROUP BY 1, 2
