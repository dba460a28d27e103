-- Each scored month with the previous scored month.
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM loan_scores)
