"""Retrain on all labelled data and publish the models that outperform the current ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from labelgrove.functions.metrics import TIE_TOLERANCE
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    FEATURES,
    LAB_RESULTS,
    SIGHTINGS,
    CATEGORICAL_COLUMNS,
)
from labelgrove.jobs.registry import job
from labelgrove.jobs.updates import resolve_lab_results
from labelgrove.operators.evaluation import confusion_counts, with_metrics
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.scoring import select_latest_model
from labelgrove.operators.selection import try_schedules, try_trees
from labelgrove.operators.splits import SPLITS, stratified_split
from labelgrove.operators.tree.predict import predict_with_trees
from labelgrove.plans.concurrency import run_concurrently
from labelgrove.plans.lineage import local_table, stage
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import AppendTable

_COMPARISON_SCHEMA = (
    "model string, grid_position int, n_train bigint, n_test bigint, current_model_id bigint, current_f1 double,"
    " current_fn bigint, new_f1 double, new_fn bigint, promoted boolean"
)
# Maps each model type to its (read, tune, predict) functions.
_MODEL_TYPES = {
    "tree": (catalog.saved_trees, try_trees, predict_with_trees),
    "logistic": (catalog.saved_weights, try_schedules, predict_with_weights),
}


@job
def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain both models on specimens and confirmed sightings; publish those that improve on the current test F1.

    Writes ``comparison`` and appends each promoted model to ``published_tree`` or ``published_logistic`` with a new
    ``model_id``. The saved models are not modified.
    """
    outputs = Outputs.at(spark, output_dir)
    confirmed = stage(
        resolve_lab_results(
            LAB_RESULTS.read(spark, data_dir), SIGHTINGS.read(spark, data_dir)
        )
    )
    sources = catalog.read_specimens_with_split(spark, data_dir), stratified_split(
        confirmed, "sighting_id"
    )
    combined_df = DataFrame.union(
        *[df.select("split", "label", *CATEGORICAL_COLUMNS) for df in sources]
    )
    patterns = Patterns.of(combined_df, FEATURES, sample_column="split", samples=SPLITS)
    train, validation, test = map(patterns.only, SPLITS)
    train.require_rows()

    def retrain_and_promote_model(model_type: str) -> tuple:
        read, tune, predict = _MODEL_TYPES[model_type]

        def evaluate_latest_model(models: DataFrame) -> tuple[float, int]:
            scored = predict(test.per_model(), select_latest_model(models), FEATURES)
            return with_metrics(confusion_counts(scored, [])).select("f1", "fn").first()

        saved_models = read(spark, data_dir)
        current_id = saved_models.agg(F.max("model_id")).first()[0]
        grid_position, model = tune(train, validation).winner()
        new_metrics = evaluate_latest_model(model)
        current_metrics = (
            (None, None) if current_id is None else evaluate_latest_model(saved_models)
        )
        promoted = (
            current_id is None
            or round(new_metrics[0] - current_metrics[0], 12) >= TIE_TOLERANCE
        )
        if promoted:
            _publish_model(
                model,
                AppendTable(
                    spark, outputs.path(f"published_{model_type}"), model.schema
                ),
                current_id or 0,
            )
        return (
            model_type,
            grid_position,
            train.totals.sum(),
            test.totals.sum(),
            current_id,
            *current_metrics,
            *new_metrics,
            promoted,
        )

    comparison_rows = run_concurrently(
        spark,
        *[
            partial(retrain_and_promote_model, model_type)
            for model_type in _MODEL_TYPES
        ],
    )
    return outputs.write(
        "comparison", local_table(spark, comparison_rows, _COMPARISON_SCHEMA)
    )


def _publish_model(
    model: DataFrame, published_table: AppendTable, last_saved_id: int
) -> None:
    """Append a model in one commit with an id above all existing ids, unless it matches the latest published model."""

    def normalize_model(df: DataFrame) -> DataFrame:
        rounded = {
            name: F.round(name, 8) for name, dtype in df.dtypes if dtype == "double"
        }
        return df.drop("model_id").withColumns(rounded)

    candidate = normalize_model(model)
    latest = normalize_model(select_latest_model(published_table.read()))
    if not candidate.subtract(latest).union(latest.subtract(candidate)).isEmpty():
        model_id = max(last_saved_id, published_table.version(), 0) + 1
        published_table.commit(
            model.withColumn("model_id", lit(model_id)), version=model_id
        )
