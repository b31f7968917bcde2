"""DuckDB subqueries shared by the other ``*_sql`` modules, written to be easy to verify rather than to scale."""

from labelgrove.jobs.catalog import MISSING, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS

CATEGORICAL_COLUMNS_SQL = ", ".join(CATEGORICAL_COLUMNS)
IMPUTED_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, '{MISSING}') AS {name}" for name in CATEGORICAL_COLUMNS
)
FEATURE_POSITION = f"list_position({list(CATEGORICAL_COLUMNS)}, feature)"

ALL_SPECIMENS = (
    f"(SELECT specimen_id, site_id, {IMPUTED_COLUMNS_SQL}, poisonous FROM specimens)"
)
LABELLED = f"(SELECT *, CAST(poisonous = 'p' AS INTEGER) AS label FROM {ALL_SPECIMENS} WHERE poisonous IS NOT NULL)"
SIGHTINGS = f"(SELECT DISTINCT sighting_id, site_id, observed_at, received_at, {IMPUTED_COLUMNS_SQL} FROM sightings)"
MEASUREMENTS = f"""(
    SELECT DISTINCT specimen_id, {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in NUMERIC_COLUMNS)}
    FROM measurements)"""
UNPIVOTED_MEASUREMENTS = f"""(
    SELECT specimen_id, measure, CASE WHEN NOT isnan(amount) THEN amount END AS amount
    FROM {MEASUREMENTS} UNPIVOT INCLUDE NULLS (amount FOR measure IN ({", ".join(NUMERIC_COLUMNS)})))"""

CURRENT_TREE = "(SELECT * FROM saved_trees WHERE model_id = (SELECT max(model_id) FROM saved_trees))"
CURRENT_WEIGHTS = "(SELECT * FROM saved_weights WHERE model_id = (SELECT max(model_id) FROM saved_weights))"

SPLIT = f"""(
    WITH sizes AS (
        SELECT count(*) AS n, count(*) - sum(label) AS n0, (3 * n + 19) // 20 AS tested,
               (3 * (n - tested) + 16) // 17 AS validated
        FROM {LABELLED}),
    quotas AS (
        SELECT *, (2 * tested * n0 + n) // greatest(2 * n, 1) AS tested0,
               (2 * validated * (n0 - tested0) + n - tested) // greatest(2 * (n - tested), 1) AS validated0
        FROM sizes),
    shuffled AS (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || specimen_id), specimen_id) AS turn
        FROM {LABELLED})
    SELECT shuffled.*,
           CASE WHEN turn <= if(label = 0, tested0, tested - tested0) THEN 'test'
                WHEN turn <= if(label = 0, tested0 + validated0, tested + validated - tested0 - validated0)
                THEN 'validation' ELSE 'train' END AS split
    FROM shuffled, quotas)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
MATRIX_CELLS = "(VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)"


def class_name(label: str) -> str:
    return f"if({label} = 1, 'Venenoso', 'Comestible')"


def pairs(relation: str) -> str:
    """Build SQL that unpivots the categorical columns into ``feature`` and ``category``."""
    return f"(SELECT * FROM {relation} UNPIVOT (category FOR feature IN ({CATEGORICAL_COLUMNS_SQL})))"


def with_region_sql(relation: str) -> str:
    return f"(SELECT found.*, region_name FROM {relation} AS found LEFT JOIN sites USING (site_id))"


def category_summary_sql(relation: str) -> str:
    return f"""(
        SELECT feature, CAST(sum(uses) AS BIGINT) AS n,
               CAST(sum(if(category = '{MISSING}', uses, 0)) AS BIGINT) AS n_missing, count(*) AS n_unique,
               first(category ORDER BY uses DESC, category) AS top, max(uses) AS freq
        FROM (SELECT feature, category, count(*) AS uses FROM {pairs(relation)} GROUP BY ALL)
        GROUP BY feature)"""


def tree_predictions_sql(relation: str, key: str, trees: str = "saved_trees") -> str:
    """Build SQL that scores each row with every tree, adding ``model_id``, ``leaf_id`` and ``prediction``."""
    return f"""(
        WITH RECURSIVE held AS MATERIALIZED (SELECT {key}, feature, category FROM {pairs(relation)}),
        walk AS (
            SELECT model_id, {key}, node_id, 0 AS prediction FROM {relation}, {trees} WHERE node_id = 'r'
            UNION ALL
            SELECT walk.model_id, walk.{key}, walk.node_id || if(held.feature IS NULL, '1', '0'),
                   if(held.feature IS NULL, class_if_false, class_if_true)
            FROM walk
            JOIN {trees} AS test USING (model_id, node_id)
            LEFT JOIN held ON held.{key} = walk.{key} AND held.feature = test.feature AND held.category = test.category)
        SELECT found.*, model_id, node_id AS leaf_id, prediction
        FROM (SELECT * FROM walk ANTI JOIN {trees} USING (model_id, node_id)) JOIN {relation} AS found USING ({key}))"""


def logistic_predictions_sql(
    relation: str, key: str, weights: str = "saved_weights"
) -> str:
    """Build SQL that adds ``model_id``, ``z``, ``probability`` and ``prediction`` for every logistic model."""
    return f"""(
        WITH addends AS (
            SELECT model_id, {key}, weight FROM {pairs(relation)} JOIN {weights} USING (feature, category)
            UNION ALL
            SELECT model_id, {key}, weight FROM {relation}, {weights} WHERE feature = 'intercept')
        SELECT found.*, model_id, z, 1 / (1 + exp(-z)) AS probability, CAST(probability > 0.5 AS INTEGER) AS prediction
        FROM (SELECT model_id, {key}, sum(weight) AS z FROM addends GROUP BY ALL) JOIN {relation} AS found USING ({key}))"""


def paired_predictions_sql(relation: str, key: str) -> str:
    """Build SQL that adds both predictions for each ``model_id`` that has a tree and a logistic model."""
    return f"""(
        SELECT tree.* EXCLUDE (prediction), tree.prediction AS tree_prediction,
               probability, logistic.prediction AS logistic_prediction
        FROM {tree_predictions_sql(relation, key)} AS tree JOIN {logistic_predictions_sql(relation, key)} AS logistic USING (model_id, {key}))"""
