"""DuckDB SQL equivalents of the tree jobs that do not fit a tree."""

from labelgrove.jobs.catalog_sql import (
    LABELLED,
    UNPIVOTED_MEASUREMENTS,
    SIGHTINGS,
    FEATURE_POSITION,
    class_name,
    pairs,
    tree_predictions_sql,
)

_ENTROPY = "CASE WHEN {p} > 0 AND {p} < 1 THEN -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}) ELSE 0 END"
_GINI = "coalesce(2 * {p} * (1 - {p}), 0)"


def _gain_sql(impurity_template: str) -> str:
    """Build the gain SQL for a split matching ``n_true`` of ``n`` rows and ``positive_true`` of ``positive`` rows."""
    parent_impurity = impurity_template.format(p="(positive / n)")
    true_impurity = impurity_template.format(p="(positive_true / n_true)")
    false_impurity = impurity_template.format(
        p="((positive - positive_true) / nullif(n - n_true, 0))"
    )
    return f"({parent_impurity} - n_true / n * {true_impurity} - (n - n_true) / n * {false_impurity})"


def _categorical_splits_sql(relation: str, group_key: str) -> str:
    return f"""(
        SELECT {group_key}, feature, category, count(*) AS n_true, sum(label) AS positive_true,
               CAST(sum(count(*)) OVER one_feature AS BIGINT) AS n, sum(sum(label)) OVER one_feature AS positive
        FROM {pairs(relation)}
        GROUP BY {group_key}, feature, category
        WINDOW one_feature AS (PARTITION BY {group_key}, feature))"""


def best_split_sql(relation: str, group_key: str) -> str:
    return f"""
        SELECT {group_key}, n, if(wins, feature, NULL) AS feature, if(wins, category, NULL) AS category,
               if(wins, n_true, NULL) AS n_true, if(wins, round(gain, 9), NULL) AS gain
        FROM (
            SELECT *, {_gain_sql(_ENTROPY)} AS gain, round(gain, 12) > 0 AS wins FROM {_categorical_splits_sql(relation, group_key)}
            QUALIFY row_number() OVER (
                PARTITION BY {group_key} ORDER BY round(gain, 12) DESC, {FEATURE_POSITION}, category) = 1)"""


SPLIT_GAINS = f"""
SELECT feature, category, n_true, n - n_true AS n_false,
       abs(round({_gain_sql(_ENTROPY)}, 9)) AS entropy_gain, abs(round({_gain_sql(_GINI)}, 9)) AS gini_gain
FROM {_categorical_splits_sql(f"(SELECT *, 1 AS everything FROM {LABELLED})", "everything")}"""

BEST_SPLIT = best_split_sql(LABELLED, "site_id")

THRESHOLD_GAINS = f"""
WITH tests AS (
    SELECT DISTINCT measure, amount AS threshold,
           count(*) OVER reached AS n_true, sum(label) OVER reached AS positive_true,
           count(*) OVER (PARTITION BY measure) AS n, sum(label) OVER (PARTITION BY measure) AS positive
    FROM {UNPIVOTED_MEASUREMENTS} JOIN {LABELLED} USING (specimen_id)
    WINDOW reached AS (PARTITION BY measure ORDER BY amount DESC NULLS LAST)),
gains AS (SELECT *, {_gain_sql(_ENTROPY)} AS exact FROM tests WHERE isfinite(threshold))
SELECT measure, threshold, n_true, n - n_true AS n_false, abs(round(exact, 9)) AS gain,
       round(exact, 12) > 0
       AND row_number() OVER (PARTITION BY measure ORDER BY round(exact, 12) DESC, threshold) = 1 AS is_best
FROM gains"""

TREE_PREDICT = f"""
SELECT model_id, sighting_id, leaf_id, prediction, {class_name("prediction")} AS class_name
FROM {tree_predictions_sql(SIGHTINGS, "sighting_id")}"""

TREE_RULES = f"""
WITH RECURSIVE paths AS (
    SELECT model_id, node_id, CAST(NULL AS VARCHAR) AS rule, feature AS root_feature, 0 AS prediction
    FROM saved_trees WHERE node_id = 'r'
    UNION ALL
    SELECT model_id, node_id || side,
           concat_ws(' AND ', rule, feature || if(side = '0', ' == ''', ' != ''') || category || ''''),
           root_feature, if(side = '0', class_if_true, class_if_false)
    FROM paths JOIN saved_trees USING (model_id, node_id), (VALUES ('0'), ('1')) AS sides(side)),
leaves AS (SELECT * RENAME (node_id AS leaf_id) FROM paths ANTI JOIN saved_trees USING (model_id, node_id)),
reached AS (
    SELECT model_id, leaf_id, count(*) AS n, count(*) FILTER (label = prediction) AS n_correct
    FROM {tree_predictions_sql(LABELLED, "specimen_id")} GROUP BY model_id, leaf_id)
SELECT model_id, leaf_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY leaf_id) AS INTEGER) AS position,
       rule, root_feature, prediction, coalesce(n, 0) AS n, coalesce(n_correct, 0) AS n_correct
FROM leaves LEFT JOIN reached USING (model_id, leaf_id)"""
