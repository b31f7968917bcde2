"""Expected results of the streaming jobs, as DuckDB SQL batch queries over the full dataset."""

from labelgrove.jobs.catalog_sql import (
    CURRENT_TREE,
    CURRENT_WEIGHTS,
    LABELLED,
    MATRIX_CELLS,
    SIGHTINGS,
    category_summary_sql,
    with_region_sql,
    tree_predictions_sql,
    logistic_predictions_sql,
)
from labelgrove.jobs.ingestion_sql import INGEST_SPECIMEN_FILES
from labelgrove.jobs.trees_sql import best_split_sql
from labelgrove.jobs.updates_sql import CONFIRMED_SIGHTINGS

LINE_STATUS_COUNTS = f"SELECT file_name, status, count(*) AS n FROM ({INGEST_SPECIMEN_FILES}) GROUP BY ALL"

CLASSIFIED_SIGHTINGS = f"""
SELECT sighting_id, leaf_id, tree.prediction AS tree_prediction, probability, logistic.prediction AS logistic_prediction
FROM {tree_predictions_sql(SIGHTINGS, "sighting_id", CURRENT_TREE)} AS tree
JOIN {logistic_predictions_sql(SIGHTINGS, "sighting_id", CURRENT_WEIGHTS)} AS logistic USING (sighting_id)"""

SIGHTING_PROFILE = f"SELECT * FROM {category_summary_sql(SIGHTINGS)}"

DAILY_RISK = f"""
SELECT CAST(observed_at AS DATE) AS observed_day, region_name, count(*) AS n,
       count(*) FILTER (prediction = 1) AS n_poisonous,
       count(*) FILTER (received_at > observed_at + INTERVAL 24 HOUR) AS n_late, avg(probability) AS mean_probability
FROM {with_region_sql(logistic_predictions_sql(SIGHTINGS, "sighting_id", CURRENT_WEIGHTS))}
WHERE observed_at IS NOT NULL
GROUP BY ALL"""

LABORATORY_CONFUSION = f"""
WITH judged AS (SELECT * FROM ({CLASSIFIED_SIGHTINGS}) JOIN ({CONFIRMED_SIGHTINGS}) USING (sighting_id))
SELECT model, actual, predicted, count(sighting_id) AS n
FROM (VALUES ('tree'), ('logistic')) AS kinds(model)
CROSS JOIN {MATRIX_CELLS}
LEFT JOIN judged ON label = actual AND if(model = 'tree', tree_prediction, logistic_prediction) = predicted
GROUP BY model, actual, predicted"""

BEST_RULE_PER_REGION = best_split_sql(with_region_sql(LABELLED), "region_name")
