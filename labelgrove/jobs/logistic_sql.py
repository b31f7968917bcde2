"""DuckDB SQL equivalents of the logistic regression jobs that do not train a model."""

from labelgrove.jobs.catalog_sql import (
    ALL_SPECIMENS,
    CURRENT_WEIGHTS,
    LABELLED,
    SIGHTINGS,
    class_name,
    pairs,
    logistic_predictions_sql,
)

LOGISTIC_PREDICT_PROBA = f"""
SELECT specimen_id, z, probability FROM {logistic_predictions_sql(ALL_SPECIMENS, "specimen_id", CURRENT_WEIGHTS)}"""

LOGISTIC_PREDICT = f"""
SELECT model_id, sighting_id, probability, prediction, {class_name("prediction")} AS class_name
FROM {logistic_predictions_sql(SIGHTINGS, "sighting_id")}"""

PREDICTION_REASONS = f"""
SELECT sighting_id,
       CAST(row_number() OVER (
           PARTITION BY sighting_id ORDER BY weight DESC, feature || '_' || category) AS INTEGER) AS rank,
       feature || '_' || category AS name, weight, probability
FROM {pairs(logistic_predictions_sql(SIGHTINGS, "sighting_id", CURRENT_WEIGHTS))} JOIN {CURRENT_WEIGHTS} USING (feature, category)
WHERE prediction = 1
QUALIFY rank <= 3"""

LOGISTIC_GRADIENT = f"""
WITH judged AS MATERIALIZED {logistic_predictions_sql(LABELLED, "specimen_id")},
residuals AS (
    SELECT model_id, feature, category, probability - label AS residual FROM {pairs("judged")}
    UNION ALL
    SELECT model_id, 'intercept', '', probability - label FROM judged)
SELECT model_id, feature, category, count(residual) AS n,
       coalesce(round(fsum(residual) / (SELECT count(*) FROM {LABELLED}), 12), 0) AS gradient
FROM saved_weights LEFT JOIN residuals USING (model_id, feature, category)
GROUP BY model_id, feature, category"""
