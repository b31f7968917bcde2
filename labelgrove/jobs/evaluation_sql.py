"""DuckDB SQL reference implementations of the evaluation jobs."""

from labelgrove.jobs.catalog_sql import (
    CONFUSION_COUNTS,
    F1,
    LABELLED,
    MATRIX_CELLS,
    PRECISION,
    RECALL,
    SIGHTINGS,
    SPLIT,
    with_region_sql,
    tree_predictions_sql,
    paired_predictions_sql,
    logistic_predictions_sql,
)

_LOGISTIC_PREDICTIONS = logistic_predictions_sql(LABELLED, "specimen_id")
_PREDICTIONS = f"""(
    SELECT 'tree' AS model, model_id, site_id, label, prediction FROM {tree_predictions_sql(LABELLED, "specimen_id")}
    UNION ALL
    SELECT 'logistic', model_id, site_id, label, prediction FROM {_LOGISTIC_PREDICTIONS})"""
_LOGISTIC_IDS = "(SELECT DISTINCT model_id FROM saved_weights)"

CONFUSION_MATRIX = f"""
SELECT model, model_id, actual, predicted, coalesce(n, 0) AS n
FROM (SELECT 'tree' AS model, model_id FROM saved_trees UNION SELECT 'logistic', model_id FROM saved_weights)
CROSS JOIN {MATRIX_CELLS}
LEFT JOIN (
    SELECT model, model_id, label AS actual, prediction AS predicted, count(*) AS n FROM {_PREDICTIONS} GROUP BY ALL
) USING (model, model_id, actual, predicted)"""

BINARY_METRICS = f"""
SELECT model, model_id, region_name, n, (tp + tn) / n AS accuracy,
       {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1
FROM (
    SELECT model, model_id, region_name, count(*) AS n, {CONFUSION_COUNTS}
    FROM {with_region_sql(_PREDICTIONS)} GROUP BY ALL)"""

MODEL_VERDICT = f"""
SELECT model_id, site_id,
       max({F1}) FILTER (model = 'tree') AS tree_f1, max({F1}) FILTER (model = 'logistic') AS logistic_f1,
       CASE WHEN abs(tree_f1 - logistic_f1) < 0.0001 THEN 'tie'
            WHEN tree_f1 > logistic_f1 THEN 'tree' ELSE 'logistic' END AS verdict
FROM (SELECT model, model_id, site_id, {CONFUSION_COUNTS} FROM {_PREDICTIONS} GROUP BY ALL)
GROUP BY model_id, site_id
HAVING count(*) = 2"""

FALSE_NEGATIVES = f"""
SELECT model_id, specimen_id, site_id,
       CASE WHEN tree_prediction + logistic_prediction = 0 THEN 'both'
            WHEN tree_prediction = 0 THEN 'tree' ELSE 'logistic' END AS missed_by,
       leaf_id, probability
FROM {paired_predictions_sql(LABELLED, "specimen_id")}
WHERE label = 1 AND tree_prediction + logistic_prediction < 2"""

MODEL_DISAGREEMENT = f"""
SELECT model_id, leaf_id, tree_prediction, count(*) AS n,
       count(*) FILTER (tree_prediction != logistic_prediction) AS n_disagree, avg(probability) AS mean_probability,
       min(sighting_id) FILTER (tree_prediction != logistic_prediction) AS first_sighting_id
FROM {paired_predictions_sql(SIGHTINGS, "sighting_id")}
GROUP BY model_id, leaf_id, tree_prediction
HAVING n_disagree > 0"""

THRESHOLD_SWEEP = f"""
WITH steps AS (
    SELECT model_id, CAST(step AS INTEGER) AS threshold_pct FROM {_LOGISTIC_IDS}, range(1, 100) AS grid(step)),
judged AS (
    SELECT model_id, threshold_pct, label, CAST(probability > threshold_pct / 100 AS INTEGER) AS prediction
    FROM steps LEFT JOIN {_LOGISTIC_PREDICTIONS} USING (model_id))
SELECT *, {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1
FROM (SELECT model_id, threshold_pct, {CONFUSION_COUNTS} FROM judged GROUP BY ALL)"""

THRESHOLD_FOR_RECALL = f"""
WITH judged AS MATERIALIZED {logistic_predictions_sql(SPLIT, "specimen_id")},
caught AS (
    SELECT model_id, z, count(*) OVER (PARTITION BY model_id ORDER BY z DESC) AS n_caught,
           count(*) OVER (PARTITION BY model_id) AS n
    FROM judged WHERE split = 'validation' AND label = 1),
cuts AS (
    SELECT model_id, max(z) AS cut_z, min(n_caught / n) AS validation_recall
    FROM caught WHERE 100 * n_caught >= 99 * n GROUP BY model_id),
tested AS (
    SELECT cuts.*, label, CAST(z >= cut_z AS INTEGER) AS prediction
    FROM cuts LEFT JOIN (FROM judged WHERE split = 'test') USING (model_id))
SELECT model_id, cut_z, 1 / (1 + exp(-cut_z)) AS threshold, validation_recall,
       fn AS test_fn, {PRECISION} AS test_precision, {RECALL} AS test_recall
FROM (SELECT model_id, cut_z, validation_recall, {CONFUSION_COUNTS} FROM tested GROUP BY ALL)"""

CALIBRATION_TABLE = f"""
SELECT model_id, CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS positive_share
FROM {_LOGISTIC_PREDICTIONS}
GROUP BY ALL"""

PROBABILITY_QUALITY = f"""
WITH ranked AS (
    SELECT *, if(label = 1, -z, z) AS miss,
           rank() OVER (PARTITION BY model_id ORDER BY z)
           + (count(*) OVER (PARTITION BY model_id, z) - 1) / 2 AS mid_rank
    FROM {_LOGISTIC_PREDICTIONS})
SELECT model_id, count(label) AS n, avg(if(miss > 40, miss, ln(1 + exp(miss)))) AS log_loss,
       avg(pow(probability - label, 2)) AS brier,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM {_LOGISTIC_IDS} LEFT JOIN ranked USING (model_id)
GROUP BY model_id"""
