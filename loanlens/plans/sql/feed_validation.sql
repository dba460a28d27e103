-- Rows, bad dates, repeated deliveries, late arrivals and customers per raw feed.
SELECT 'attr' AS feed, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attr_feed)) AS n_repeats,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ)) > 14 * 86400) AS n_late,
       count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, ingested_at,
             CASE WHEN regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
                  THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS d
      FROM attr_feed)
UNION ALL
SELECT 'fin' AS feed, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fin_feed)) AS n_repeats,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ)) > 14 * 86400) AS n_late,
       count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, ingested_at,
             CASE WHEN regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
                  THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS d
      FROM fin_feed)
UNION ALL
SELECT 'click' AS feed, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_feed)) AS n_repeats,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ)) > 14 * 86400) AS n_late,
       count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, ingested_at,
             CASE WHEN regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
                  THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS d
      FROM click_feed)
UNION ALL
SELECT 'lms' AS feed, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lms_feed)) AS n_repeats,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch(ingested_at) - epoch(CAST(d AS TIMESTAMPTZ)) > 14 * 86400) AS n_late,
       count(DISTINCT customer_id) AS n_customers
FROM (SELECT customer_id, ingested_at,
             CASE WHEN regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
                  THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS d
      FROM lms_feed)
