"""DuckDB SQL reference implementations of the ingestion jobs."""

from labelgrove.jobs.catalog import MISSING, CATEGORICAL_COLUMNS
from labelgrove.jobs.catalog_sql import (
    LABELLED,
    CATEGORICAL_COLUMNS_SQL,
    class_name,
    pairs,
)

_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN if(fields[{position}] IN ('', '?'), '{MISSING}', fields[{position}]) END AS {name}"
    for position, name in enumerate(CATEGORICAL_COLUMNS, start=1)
)

INGEST_SPECIMEN_FILES = rf"""
WITH cut AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS body, string_split(body, ',') AS fields
    FROM specimen_lines)
SELECT file_name, line_no,
       CASE WHEN coalesce(body, '') = '' THEN 'blank'
            WHEN len(fields) != 23 THEN 'field_count'
            WHEN fields[23] = 'poisonous' THEN 'header'
            WHEN fields[23] IN ('', '?') THEN 'no_target'
            ELSE 'ok' END AS status,
       {_FIELDS}, CASE WHEN status = 'ok' THEN fields[23] END AS target
FROM cut"""

LOAD_DATASET = f"""
SELECT specimen_id, {CATEGORICAL_COLUMNS_SQL}, poisonous AS target, is_positive AS label, {class_name("is_positive")} AS class_name
FROM (
    SELECT *, CAST(poisonous = if(max(label) OVER () = 1, 'p', max(poisonous) OVER ()) AS INTEGER) AS is_positive
    FROM {LABELLED})"""

VALIDATE_CATEGORIES = f"""
SELECT feature, category, count(*) AS n, min(specimen_id) AS first_specimen_id
FROM {pairs("specimens")} ANTI JOIN code_book USING (feature, category)
GROUP BY ALL"""
