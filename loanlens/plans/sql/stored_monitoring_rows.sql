-- Current stored monitoring row of each month: its latest write.
stored AS (
  SELECT * FROM monitor_log QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY written_at DESC) = 1
)
