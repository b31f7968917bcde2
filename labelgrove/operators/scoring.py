"""Scoring with tree and logistic models in a single pass over the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from labelgrove.features import Features
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.tree.predict import predict_with_trees

MODEL_TYPES = ("tree", "logistic")
PREDICTION_COLUMNS = (
    "leaf_id",
    "tree_prediction",
    "probability",
    "logistic_prediction",
)


def select_latest_model(models: DataFrame) -> DataFrame:
    """Return the rows with the highest ``model_id``, reset to 0 so that tree and logistic models share the same id."""
    latest_model_id = models.agg(F.max("model_id")).first()[0]
    return models.filter(col("model_id") == latest_model_id).withColumn(
        "model_id", lit(0).cast("bigint")
    )


def predict_with_both(
    rows: DataFrame, nodes: DataFrame, weights: DataFrame, features: Features
) -> DataFrame:
    """Add ``PREDICTION_COLUMNS`` for every ``model_id`` that has both a tree and a logistic model."""
    predictions = predict_with_weights(rows, weights, features).withColumnRenamed(
        "prediction", "logistic_prediction"
    )
    return predict_with_trees(predictions, nodes, features).withColumnRenamed(
        "prediction", "tree_prediction"
    )


def unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot the two prediction columns into two rows with ``model`` and ``prediction``."""
    stack_args = ", ".join(
        f"'{model_type}', {model_type}_prediction" for model_type in MODEL_TYPES
    )
    return predictions.selectExpr(
        "*", f"stack({len(MODEL_TYPES)}, {stack_args}) AS (model, prediction)"
    )
