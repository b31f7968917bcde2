"""DuckDB SQL equivalents of the profiling jobs that have exact results."""

from labelgrove.jobs.catalog import NUMERIC_COLUMNS
from labelgrove.jobs.catalog_sql import (
    ALL_SPECIMENS,
    LABELLED,
    UNPIVOTED_MEASUREMENTS,
    SIGHTINGS,
    CATEGORICAL_COLUMNS_SQL,
    FEATURE_POSITION,
    category_summary_sql,
    pairs,
    with_region_sql,
)

PROFILE_REPORT = f"""
SELECT feature, CAST({FEATURE_POSITION} AS INTEGER) AS position, n, n - coalesce(n_given, 0) AS n_null, n_unique, top, freq
FROM {category_summary_sql(ALL_SPECIMENS)}
LEFT JOIN (SELECT feature, count(*) AS n_given FROM {pairs("specimens")} GROUP BY feature) USING (feature)"""

DATASET_SHAPE = f"""
SELECT count(*) AS n_rows, 22 AS n_features, '{CATEGORICAL_COLUMNS_SQL.replace(" ", "")}' AS feature_names FROM specimens"""

DISTINCT_LABELS = f"""
SELECT row_number() OVER (ORDER BY poisonous) AS sort_position, poisonous AS target
FROM {LABELLED} GROUP BY poisonous"""

CLASS_DISTRIBUTION = f"""
WITH classes AS (
    SELECT poisonous AS target, count(*) AS n, sum(count(*)) OVER () AS total FROM {LABELLED} GROUP BY poisonous),
divided AS (SELECT *, 10000 * n // total AS whole, 2 * (10000 * n % total) AS twice_left FROM classes)
SELECT target, n, (whole + CAST(twice_left > total OR (twice_left = total AND whole % 2 = 1) AS INTEGER)) / 100 AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, target) AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY target) AS INTEGER) AS sort_position,
       if(target = if(bool_or(target = 'p') OVER (), 'p', max(target) OVER ()), 'Venenoso', 'Comestible') AS class_name
FROM divided"""

DESCRIBE_CATEGORICAL = f"SELECT * FROM {category_summary_sql(LABELLED)}"

FEATURE_FREQUENCIES = f"""
SELECT feature, category, count(*) AS n, count(*) FILTER (poisonous = 'p') AS n_positive,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM {pairs(ALL_SPECIMENS)}
GROUP BY feature, category"""


def _impurity_sql(relation: str, group_column: str, target: str) -> str:
    return f"""(
        SELECT {group_column}, CAST(sum(uses) AS BIGINT) AS n, count(*) AS n_classes,
               sum(share * log2(1 / share)) AS entropy, sum(share * (1 - share)) AS gini
        FROM (
            SELECT {group_column}, count(*) AS uses, count(*) / sum(count(*)) OVER (PARTITION BY {group_column}) AS share
            FROM {relation} GROUP BY {group_column}, {target})
        GROUP BY {group_column})"""


LABEL_IMPURITY = f"SELECT * FROM {_impurity_sql(LABELLED, 'site_id', 'poisonous')}"

LABEL_ENTROPY = f"""
SELECT region_name, n, entropy AS impurity FROM {_impurity_sql(with_region_sql(LABELLED), "region_name", "label")}"""

LABEL_GINI = f"SELECT habitat, n, gini AS impurity FROM {_impurity_sql(LABELLED, 'habitat', 'label')}"

DESCRIBE_MEASUREMENTS = f"""
SELECT measure, count(x) AS n, count(specimen_id) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS measure)
LEFT JOIN (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS x FROM {UNPIVOTED_MEASUREMENTS}) USING (measure)
GROUP BY measure"""

CONFLICTING_PATTERNS = f"""
SELECT min(specimen_id) AS first_specimen_id, {CATEGORICAL_COLUMNS_SQL}, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
       least(n_positive, n - n_positive) AS n_unavoidable
FROM {LABELLED}
GROUP BY {CATEGORICAL_COLUMNS_SQL}
HAVING count(DISTINCT label) = 2"""

FREQUENT_PATTERNS = f"""
SELECT {CATEGORICAL_COLUMNS_SQL}, count(*) AS n_estimate FROM {ALL_SPECIMENS}
GROUP BY {CATEGORICAL_COLUMNS_SQL}
HAVING 500 * count(*) >= (SELECT count(*) FROM specimens)"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS n, CAST(min(received_at) AS DATE) AS first_day
FROM {pairs(SIGHTINGS)} ANTI JOIN {pairs(LABELLED)} USING (feature, category)
GROUP BY feature, category"""

REGIONAL_CATEGORY_SHIFT = f"""
WITH sizes AS (SELECT region_name, count(*) AS n FROM {with_region_sql(SIGHTINGS)} GROUP BY region_name),
baseline AS (
    SELECT feature, category, count(*) / (SELECT count(*) FROM {LABELLED}) AS share
    FROM {pairs(LABELLED)} GROUP BY feature, category),
signed AS (
    SELECT region_name, feature, category,
           count(*) / sum(count(*)) OVER (PARTITION BY region_name, feature) AS share, count(*) AS uses
    FROM {pairs(with_region_sql(SIGHTINGS))} GROUP BY region_name, feature, category
    UNION ALL
    SELECT region_name, feature, category, -share, 0 FROM baseline, sizes)
SELECT region_name, feature, CAST(sum(uses) AS BIGINT) AS n,
       CASE WHEN EXISTS (FROM baseline) THEN sum(gap) / 2 END AS distance
FROM (
    SELECT region_name, feature, abs(sum(share)) AS gap, sum(uses) AS uses
    FROM signed GROUP BY region_name, feature, category)
GROUP BY region_name, feature"""
