-- Dashboard series per stored month.
SELECT snapshot_date, auc,
       CASE WHEN auc IS NULL THEN NULL WHEN auc < 0.65 THEN 'below alert' WHEN auc < 0.70 THEN 'below target' ELSE 'on target' END AS auc_band,
       coalesce(psi, 0) AS psi_shown,
       CASE WHEN coalesce(psi, 0) < 0.10 THEN 'Stable' WHEN coalesce(psi, 0) < 0.25 THEN 'Minor Shift - Monitor Closely'
            ELSE 'Major Shift - Retrain Model' END AS psi_band,
       predicted_default_rate,
       last_value(default_rate_actual IGNORE NULLS) OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS actual_rate_filled
FROM stored
