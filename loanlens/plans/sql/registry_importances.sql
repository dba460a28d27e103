-- Each version's listed importances, ranked, with their share of the listed total.
SELECT training_date, model_name, t.feature AS feature, t.importance AS importance,
       CAST(row_number() OVER (PARTITION BY training_date ORDER BY t.importance DESC, t.feature) AS INTEGER) AS rank,
       t.importance / sum(t.importance) OVER (PARTITION BY training_date) AS share
FROM (SELECT training_date, model_name, unnest(top_importances) AS t FROM model_versions)
