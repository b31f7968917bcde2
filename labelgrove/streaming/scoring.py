"""Score a stream of new rows as they arrive.

Each micro-batch is scored as a static DataFrame, so joins to a large model can detect and redistribute skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from labelgrove.features import Features
from labelgrove.functions.sql import column, quote
from labelgrove.operators.incremental import merge_sums
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.scoring import predict_with_both
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import AppendTable, SnapshotTable
from labelgrove.streaming.repeats import deduplicate_stream
from labelgrove.streaming.runner import RunningStream, start


def classify_rows(
    stream_df: DataFrame,
    id_column: str,
    tree: DataFrame,
    model: DataFrame,
    features: Features,
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Append both models' predictions to the ``predictions`` table, once per id."""
    deduplicated_df = deduplicate_stream(
        stream_df.select(*map(column, (id_column, *features.names))), id_column
    )
    predictions_ddl = "leaf_id string, tree_prediction int, probability double, logistic_prediction int"
    predictions = AppendTable(
        outputs.spark,
        outputs.path("predictions"),
        f"{_field_ddl(stream_df, id_column)}, {predictions_ddl}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.commit(predict_with_both(batch_df, tree, model, features), batch_id)

    return start(deduplicated_df, process_batch, outputs, interval, predictions.read)


def daily_positives(
    stream_df: DataFrame,
    id_column: str,
    group_col: str,
    model: DataFrame,
    features: Features,
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Aggregate ``n``, ``n_positive``, ``n_late`` and ``mean_probability`` by ``observed_at`` date and group.

    A row is late if ``received_at`` is over 24 hours after ``observed_at``; it still counts towards its observation
    date. Rows with a null ``observed_at`` are written to the ``undated`` table.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            predict_with_weights(df.filter("observed_at IS NOT NULL"), model, features)
            .groupBy(to_date("observed_at").alias("observed_day"), group_col)
            .agg(
                expr("count(*) AS n"),
                expr("sum(prediction) AS n_positive"),
                expr(
                    "count_if(received_at > observed_at + INTERVAL 24 HOURS) AS n_late"
                ),
                expr("sum(probability) AS total_probability"),
            )
        )

    metrics_ddl = "n bigint, n_positive bigint, n_late bigint, total_probability double"
    daily_totals = SnapshotTable(
        outputs.spark,
        outputs.path("days"),
        f"observed_day date, {_field_ddl(stream_df, group_col)}, {metrics_ddl}",
    )
    undated = AppendTable(outputs.spark, outputs.path("undated"), stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        undated.commit(batch_df.filter("observed_at IS NULL"), batch_id)
        merge_sums(
            daily_totals,
            aggregate_by_day(batch_df),
            ["observed_day", group_col],
            batch_id,
        )

    def read_daily_metrics() -> DataFrame:
        return (
            daily_totals.read()
            .withColumn("mean_probability", expr("total_probability / n"))
            .drop("total_probability")
        )

    return start(
        deduplicate_stream(stream_df, id_column),
        process_batch,
        outputs,
        interval,
        read_daily_metrics,
    )


def _field_ddl(df: DataFrame, column_name: str) -> str:
    return f"{quote(column_name)} {dict(df.dtypes)[column_name]}"
