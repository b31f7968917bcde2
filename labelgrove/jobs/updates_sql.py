"""Expected results of the incremental merge jobs, each as a single DuckDB SQL query over the full dataset."""

from labelgrove.jobs.catalog_sql import SIGHTINGS, CATEGORICAL_COLUMNS_SQL, pairs
from labelgrove.jobs.ingestion_sql import INGEST_SPECIMEN_FILES

CONFIRMED_SIGHTINGS = f"""
SELECT sighting_id, result_id, {CATEGORICAL_COLUMNS_SQL}, poisonous AS target, CAST(poisonous = 'p' AS INTEGER) AS label
FROM lab_results JOIN {SIGHTINGS} USING (sighting_id)
WHERE poisonous IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sighting_id ORDER BY tested_at DESC NULLS LAST, result_id DESC) = 1"""

DELIVERED_CATEGORY_COUNTS = f"""
SELECT feature, category, count(*) AS n, count(*) FILTER (target = 'p') AS n_positive,
       count(DISTINCT file_name) AS n_files
FROM {pairs(f"({INGEST_SPECIMEN_FILES})")}
GROUP BY feature, category"""
