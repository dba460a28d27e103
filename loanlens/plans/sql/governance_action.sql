-- Retrain, review or no action per stored month; a NULL metric triggers nothing.
SELECT snapshot_date, auc, psi,
       CASE WHEN coalesce(auc < 0.65, false) OR coalesce(psi >= 0.25, false) THEN 'retrain'
            WHEN coalesce(auc < 0.70, false) OR coalesce(psi >= 0.10, false) THEN 'review'
            ELSE 'no action' END AS action
FROM stored
