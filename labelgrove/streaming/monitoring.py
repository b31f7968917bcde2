"""Streaming monitoring of feature profiles and deployed model performance."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when

from labelgrove.features import Features
from labelgrove.operators.evaluation import confusion_counts, confusion_matrix
from labelgrove.operators.incremental import (
    max_per_key,
    merge_sums,
    filter_by_batch_keys,
)
from labelgrove.operators.patterns import with_label_counts
from labelgrove.operators.profile import category_counts, summarize_categories
from labelgrove.operators.scoring import MODEL_TYPES, unpivot_predictions
from labelgrove.plans.joins import unique_column_name
from labelgrove.plans.lineage import local_table, materialize
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import ChangeTable, SnapshotTable
from labelgrove.streaming.repeats import deduplicate_stream
from labelgrove.streaming.runner import RunningStream, start


def profile_features(
    stream_df: DataFrame,
    id_column: str,
    features: Features,
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Maintain summary statistics for each categorical feature in the ``profile`` table, deduplicating rows by id.

    Counts never decrease, so each profile can be derived from the previous one and the batch's updated categories.
    """
    # A constant feature gives the row count. The timestamp is fixed per batch, so min == max marks a new category.
    constant_col = unique_column_name(stream_df, "_every_row")
    batch_time_col = unique_column_name(stream_df, "_batch_time")
    deduplicated_df = deduplicate_stream(stream_df, id_column).withColumns(
        {constant_col: lit(""), batch_time_col: current_timestamp()}
    )
    counted_features = replace(
        features, categorical=(*features.categorical, constant_col)
    )
    counts_df = category_counts(
        deduplicated_df,
        counted_features,
        is_new=F.min(batch_time_col) == F.max(batch_time_col),
    )
    profile = SnapshotTable(
        outputs.spark,
        outputs.path("profile"),
        summarize_categories(counts_df, features).schema,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        n_rows = (
            updates_df.filter(col("feature") == constant_col).agg(F.max("n")).first()[0]
        )
        profile_updates_df = updates_df.filter(col("feature") != constant_col).select(
            "feature",
            lit(n_rows),
            when(col("category") == features.missing, col("n")).otherwise(0),
            col("is_new").cast("bigint"),
            "category",
            "n",
        )
        agg_exprs = (
            "max(n)",
            "max(n_missing)",
            "sum(n_unique)",
            "min(struct(-freq, top)).top",
            "max(freq)",
        )
        combined_df = profile.read(as_of=batch_id - 1).union(profile_updates_df)
        profile.commit(
            combined_df.groupBy("feature")
            .agg(*map(expr, agg_exprs))
            .toDF(*combined_df.columns),
            batch_id,
        )

    return start(counts_df, process_batch, outputs, interval, profile.read)


def track_confusion(
    stream_df: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    labels_df: DataFrame,
    id_column: str,
    precedence: Sequence[str],
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Maintain both models' confusion matrices in the ``matrices`` table as rows and ground-truth labels arrive.

    ``predict`` adds both predictions to a micro-batch of ``stream_df``. ``labels_df`` has a ``label`` column; for each
    id, the record ranked highest by ``precedence`` is used. The streams are merged into the ``outcomes`` table, with
    one small row per id regardless of arrival order or duplicates. Each micro-batch appends only the changed ids, and
    moves their counts from the old matrix cells to the new ones.
    """
    spark = outputs.spark
    events_df = stream_df.select(id_column, struct("*").alias("row")).unionByName(
        labels_df.dropna(subset=id_column).select(
            id_column, struct(*precedence, "label").alias("result")
        ),
        allowMissingColumns=True,
    )
    prediction_cols = [f"{model_type}_prediction" for model_type in MODEL_TYPES]
    schema = (
        events_df.drop("row").withColumns(dict.fromkeys(prediction_cols, lit(0))).schema
    )
    outcomes = ChangeTable(
        spark, outputs.path("outcomes"), schema, partial(max_per_key, keys=[id_column])
    )
    matrices = SnapshotTable(
        spark,
        outputs.path("matrices"),
        "model string, actual int, predicted int, n bigint",
    )
    model_types_df = local_table(
        spark, [(model_type,) for model_type in MODEL_TYPES], "model string"
    )

    def compute_matrices(df: DataFrame) -> DataFrame:
        predictions_df = unpivot_predictions(
            with_label_counts(df.dropna().select(*prediction_cols, "result.label"))
        )
        return confusion_matrix(
            confusion_counts(predictions_df, ["model"], model_types_df), ["model"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(batch_df.filter("row IS NOT NULL").select("row.*")).select(
            id_column, *prediction_cols
        )
        updates_df = (
            batch_df.filter("result IS NOT NULL")
            .drop("row")
            .unionByName(scored_df, allowMissingColumns=True)
        )
        previous_df = materialize(
            outcomes.combine(
                filter_by_batch_keys(
                    outcomes.changes(batch_id - 1), batch_df, id_column
                )
            )
        )
        merged_df = materialize(outcomes.combine(previous_df.unionByName(updates_df)))
        outcomes.commit(merged_df.subtract(previous_df), batch_id)
        deltas_df = compute_matrices(merged_df).union(
            compute_matrices(previous_df).withColumn("n", -col("n"))
        )
        merge_sums(matrices, deltas_df, ["model", "actual", "predicted"], batch_id)

    def read_matrices() -> DataFrame:
        return (
            matrices.read()
            if matrices.version() >= 0
            else compute_matrices(outcomes.read())
        )

    return start(events_df, process_batch, outputs, interval, read_matrices)
