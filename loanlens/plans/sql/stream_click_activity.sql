-- Monthly click activity with the busiest account and its share.
, per AS (
  SELECT CAST(strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS snapshot_date, customer_id, count(*) AS k
  FROM click_feed
  WHERE regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(snapshot_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
)
SELECT snapshot_date, sum(k) AS n_rows, count(*) AS n_customers,
       arg_min(customer_id, (-k, customer_id)) AS top_customer,
       round(max(k) / sum(k), 4) AS top_share
FROM per GROUP BY 1
