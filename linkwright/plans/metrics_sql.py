"""Reference SQL (DuckDB dialect) for the run-metric jobs over scored pairs and logs."""

CLASSIFICATION_F1_SQL = """
SELECT run, split,
  count(*) FILTER (WHERE prob > 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE prob > 0.5 AND label <> 1) AS fp,
  count(*) FILTER (WHERE prob <= 0.5 AND label = 1) AS fn,
  CASE WHEN 2 * count(*) FILTER (WHERE prob > 0.5 AND label = 1)
            + count(*) FILTER (WHERE prob > 0.5 AND label <> 1)
            + count(*) FILTER (WHERE prob <= 0.5 AND label = 1) = 0 THEN 0.0
       ELSE 2.0 * count(*) FILTER (WHERE prob > 0.5 AND label = 1)
            / (2 * count(*) FILTER (WHERE prob > 0.5 AND label = 1)
               + count(*) FILTER (WHERE prob > 0.5 AND label <> 1)
               + count(*) FILTER (WHERE prob <= 0.5 AND label = 1)) END AS f1
FROM validation_scores WHERE label IS NOT NULL AND prob IS NOT NULL
GROUP BY run, split
"""

TUNE_THRESHOLD_SQL = """
WITH grid AS (SELECT i / 20.0 AS t FROM range(0, 20) g(i)),
v AS (SELECT run, label, prob FROM validation_scores
      WHERE split = 'valid' AND label IS NOT NULL AND prob IS NOT NULL),
c AS (
  SELECT run, t,
    count(*) FILTER (WHERE prob > t AND label = 1) AS tp,
    count(*) FILTER (WHERE prob > t AND label <> 1) AS fp,
    count(*) FILTER (WHERE prob <= t AND label = 1) AS fn
  FROM v, grid GROUP BY run, t),
f AS (SELECT run, t, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c),
best AS (SELECT run, t, f1 FROM f QUALIFY row_number() OVER (PARTITION BY run ORDER BY f1 DESC, t) = 1)
SELECT run, CASE WHEN f1 > 0 THEN t ELSE 0.5 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM best
"""

BEST_CHECKPOINTS_SQL = """
WITH m AS (SELECT DISTINCT ON (metric_id) * FROM epoch_metrics),
latest AS (SELECT run, max(attempt) AS attempt FROM m GROUP BY run),
rows AS (SELECT m.* FROM m JOIN latest USING (run, attempt) WHERE step > 5),
best AS (SELECT run, attempt, step, valid_f1, test_f1 FROM rows
         QUALIFY row_number() OVER (PARTITION BY run ORDER BY valid_f1 DESC, step) = 1)
SELECT run, CAST(attempt AS INTEGER) AS attempt,
  CAST(CASE WHEN valid_f1 > 0 THEN step END AS INTEGER) AS best_step,
  CASE WHEN valid_f1 > 0 THEN valid_f1 ELSE 0.0 END AS best_valid_f1,
  CASE WHEN valid_f1 > 0 THEN test_f1 ELSE 0.0 END AS test_f1
FROM best
"""
