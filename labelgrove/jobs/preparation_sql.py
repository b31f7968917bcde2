"""DuckDB SQL equivalents of the preparation jobs."""

from labelgrove.jobs.catalog import NUMERIC_COLUMNS
from labelgrove.jobs.catalog_sql import (
    ALL_SPECIMENS,
    LABELLED,
    UNPIVOTED_MEASUREMENTS,
    MEASUREMENTS,
    SPLIT,
    CATEGORICAL_COLUMNS_SQL,
    FEATURE_POSITION,
    class_name,
    pairs,
)

FILL_MISSING = f"SELECT * EXCLUDE (site_id) FROM {ALL_SPECIMENS}"

ENCODE_TARGET = """
SELECT *, CAST(target = positive_class AS INTEGER) AS label
FROM (
    SELECT specimen_id, habitat AS target,
           if(bool_or(habitat = 'p') OVER (), 'p', max(habitat) OVER ()) AS positive_class
    FROM specimens WHERE habitat IS NOT NULL)"""

DECODE_LABELS = (
    f"SELECT specimen_id, label, {class_name('label')} AS class_name FROM {LABELLED}"
)

PARTITION_BY_VALUE = (
    "SELECT specimen_id, coalesce(stalk_root = 'm', false) AS branch FROM specimens"
)

PARTITION_BY_THRESHOLD = f"""
SELECT specimen_id, coalesce(amount >= 60, false) AS branch FROM {UNPIVOTED_MEASUREMENTS} WHERE measure = 'cap_diameter_mm'"""

STRATIFIED_SPLIT = f"SELECT specimen_id, label, split FROM {SPLIT}"

APPROX_STRATIFIED_SPLIT = f"""
SELECT specimen_id, label, CASE WHEN draw < 0.15 THEN 'test' WHEN draw < 0.3 THEN 'validation' ELSE 'train' END AS split
FROM (SELECT *, CAST('0x' || left(md5('42:' || specimen_id), 12) AS BIGINT) / pow(16, 12) AS draw FROM {LABELLED})"""

SPLIT_SIZES = f"""
SELECT split, count(label) AS n, count(*) FILTER (label = 1) AS n_positive, avg(label) AS positive_share
FROM (VALUES ('train'), ('validation'), ('test')) AS splits(split) LEFT JOIN {SPLIT} USING (split)
GROUP BY split"""

SELECT_SPLIT = f"SELECT specimen_id, {CATEGORICAL_COLUMNS_SQL}, label FROM {SPLIT} WHERE split = 'test'"

STRATIFIED_KFOLD = f"""
SELECT specimen_id, label,
       CAST((row_number() OVER (ORDER BY label, md5('42:' || specimen_id), specimen_id) - 1) % 5 AS INTEGER) AS fold
FROM {LABELLED}"""

ONE_HOT_VOCABULARY = f"""
SELECT CAST(row_number() OVER (ORDER BY {FEATURE_POSITION}, category) - 1 AS INTEGER) AS position,
       feature, category, feature || '_' || category AS name
FROM (SELECT DISTINCT feature, category FROM {pairs(SPLIT)} WHERE split = 'train')"""

ONE_HOT_ENCODE = f"""
SELECT specimen_id, CAST(list_position({list(NUMERIC_COLUMNS)}, measure) - 1 AS INTEGER) AS position, amount AS x
FROM {UNPIVOTED_MEASUREMENTS} SEMI JOIN specimens USING (specimen_id)
WHERE amount IS DISTINCT FROM 0
UNION ALL
SELECT specimen_id, position + 5, 1
FROM {pairs(ALL_SPECIMENS)}
JOIN ({ONE_HOT_VOCABULARY}) USING (feature, category)
SEMI JOIN {MEASUREMENTS} USING (specimen_id)"""

PREPARE_TRAINING_DATA = f"""
SELECT specimen_id, split, label,
       coalesce(string_agg(CAST(position AS VARCHAR), ',' ORDER BY position), '') AS positions,
       CAST(count(*) - count(position) AS INTEGER) AS n_unseen
FROM {pairs(SPLIT)} LEFT JOIN ({ONE_HOT_VOCABULARY}) USING (feature, category)
GROUP BY specimen_id, split, label"""
