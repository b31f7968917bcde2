"""Incremental training on streams of labelled rows."""

from functools import partial

from pyspark.sql import DataFrame

from labelgrove.features import Features
from labelgrove.functions.impurity import entropy
from labelgrove.operators.incremental import (
    greatest_per_key,
    max_per_key,
    filter_by_batch_keys,
)
from labelgrove.operators.logistic.descent import Schedule
from labelgrove.operators.logistic.design import WEIGHT_SCHEMA
from labelgrove.operators.logistic.stochastic import fit_by_sgd
from labelgrove.operators.patterns import with_label_counts
from labelgrove.operators.tree.gains import best_rules, category_tests
from labelgrove.operators.tree.nodes import SPLIT_COLUMNS
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import ChangeTable, SnapshotTable
from labelgrove.streaming.runner import RunningStream, start

# Default training schedule for each micro-batch.
BATCH_SCHEDULE = Schedule(0.1, 5)


def track_best_rules(
    labelled_df: DataFrame,
    group_col: str,
    features: Features,
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Maintain each group's best single split in the ``rules`` table.

    Each micro-batch appends only the changed class counts to the ``tests`` table and rescores only the affected groups.
    """
    splits_df = category_tests(with_label_counts(labelled_df), features, [group_col])
    key_ddl = f"{group_col} {dict(labelled_df.dtypes)[group_col]}"
    schema = f"{key_ddl}, n bigint, feature string, category string, n_true bigint, gain double"
    rules = SnapshotTable(outputs.spark, outputs.path("rules"), schema)
    # Counts never decrease, so a split's maximum counts are also its latest.
    get_latest_counts = partial(max_per_key, keys=[group_col, *SPLIT_COLUMNS])
    split_counts = ChangeTable(
        outputs.spark, outputs.path("tests"), splits_df.schema, get_latest_counts
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        split_counts.commit(updates_df, batch_id)
        rescored_df = best_rules(
            get_latest_counts(
                filter_by_batch_keys(
                    split_counts.changes(batch_id), updates_df, group_col
                )
            ),
            features,
            [group_col],
            entropy,
        )
        rules.commit(
            greatest_per_key(
                rules.read(as_of=batch_id - 1).union(rescored_df), group_col, ["n"]
            ),
            batch_id,
        )

    return start(splits_df, process_batch, outputs, interval, rules.read)


def train_incrementally(
    labelled_df: DataFrame,
    id_column: str,
    features: Features,
    outputs: Outputs,
    interval: str | None = None,
    schedule: Schedule = BATCH_SCHEDULE,
) -> RunningStream:
    """Train a logistic model on each micro-batch, warm-starting from the previous batch's stored ``weights``.

    Previously unseen categories are added to the model.
    """
    weights = SnapshotTable(outputs.spark, outputs.path("weights"), WEIGHT_SCHEMA)

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            previous_weights_df = weights.read(as_of=batch_id - 1)
            weights.commit(
                fit_by_sgd(
                    batch_df, features, id_column, [schedule], previous_weights_df
                ),
                batch_id,
            )

    return start(labelled_df, train_batch, outputs, interval, weights.read)
