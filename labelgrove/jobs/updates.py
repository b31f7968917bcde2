"""Jobs that incrementally update stored tables and models as new files and lab results arrive."""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, percentile_approx

from labelgrove.errors import NoModelError
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    FEATURES,
    FUNGI,
    LAB_RESULTS,
    SIGHTINGS,
    SPECIMEN_LINES,
    CATEGORICAL_DDL,
    CATEGORICAL_COLUMNS,
)
from labelgrove.jobs.registry import job
from labelgrove.operators.incremental import (
    greatest_per_key,
    sum_per_key,
    filter_by_batch_keys,
)
from labelgrove.operators.logistic.descent import Schedule, resume_gradient_descent
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.prepare import fill_missing
from labelgrove.operators.profile import category_counts
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import materialize, stage, temporary_work
from labelgrove.plans.ranks import with_row_number
from labelgrove.sources.delimited import LINE_KEY, accepted_rows, parse_lines
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import AppendTable, ChangeTable

# Ordering columns that determine the latest result for a sighting. Arrival time is ignored.
RESULT_PRECEDENCE = ("tested_at", "result_id")


class ConfirmedSightings:
    """Store for lab-labelled sightings (``confirmed``) and results with no matching sighting yet (``unmatched``).

    Each merge appends only the current batch's changes to either table.
    """

    def __init__(self, outputs: Outputs) -> None:
        spark = outputs.spark
        schema = f"sighting_id bigint, result_id bigint, {CATEGORICAL_DDL}, target string, label int"
        latest_result = partial(
            greatest_per_key, key="sighting_id", order=RESULT_PRECEDENCE
        )
        self.confirmed = ChangeTable(
            spark,
            outputs.path("confirmed"),
            f"{schema}, tested_at timestamp_ntz",
            latest_result,
        )
        latest_status = partial(greatest_per_key, key="result_id", order=["settled"])
        self.unmatched = ChangeTable(
            spark,
            outputs.path("unmatched"),
            f"{LAB_RESULTS.schema}, settled boolean",
            latest_status,
        )

    def merge(self, results_df: DataFrame, sightings_df: DataFrame) -> None:
        """Upsert a batch of results, saving unmatched ones for retry. The sightings may contain duplicates."""
        with temporary_work():
            conclusive_df = results_df.filter(isnotnull(FUNGI.target))
            unmatched_df = lookup_join(
                conclusive_df,
                self._confirm(conclusive_df, sightings_df),
                ["sighting_id"],
                "left_anti",
            )
            self.unmatched.commit(
                unmatched_df.withColumn("settled", lit(False)),
                self.unmatched.version() + 1,
            )

    def merge_waiting(self, sightings_df: DataFrame) -> None:
        """Upsert previously unmatched results whose sightings have since arrived."""
        pending_df = self.waiting()
        if not pending_df.isEmpty():
            with temporary_work():
                # A failure between the two writes replays these results, which is safe because the merge is idempotent.
                matched_df = lookup_join(
                    pending_df,
                    self._confirm(pending_df, sightings_df),
                    ["sighting_id"],
                    "left_semi",
                )
                self.unmatched.commit(
                    matched_df.withColumn("settled", lit(True)),
                    self.unmatched.version() + 1,
                )

    def read(self) -> DataFrame:
        return self.confirmed.read().drop("tested_at")

    def waiting(self) -> DataFrame:
        return self.unmatched.read().filter("NOT settled").drop("settled")

    def _confirm(self, results_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
        confirmed_df = stage(
            resolve_lab_results(
                results_df,
                filter_by_batch_keys(sightings_df, results_df, "sighting_id"),
            )
        )
        self.confirmed.commit(confirmed_df, self.confirmed.version() + 1)
        return confirmed_df.select("sighting_id")


def resolve_lab_results(results_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
    """Join the latest conclusive result for each sighting, including its ``label``, to that sighting's features."""
    labelled_df = FUNGI.labelled(results_df).withColumnRenamed(FUNGI.target, "target")
    conclusive_df = labelled_df.select(
        "sighting_id", *RESULT_PRECEDENCE, "target", "label"
    )
    features_df = (
        fill_missing(sightings_df, FEATURES)
        .select("sighting_id", *CATEGORICAL_COLUMNS)
        .distinct()
    )
    return greatest_per_key(conclusive_df, "sighting_id", RESULT_PRECEDENCE).join(
        features_df, "sighting_id"
    )


class CategoryCounts:
    """Store for cumulative category counts (``counts``) and the manifest of processed files (``files``).

    A batch is visible only after its file list is committed, so a failure between the two writes cannot lose or
    double-count data.
    """

    def __init__(self, outputs: Outputs) -> None:
        schema = "feature string, category string, n bigint, n_positive bigint, n_files bigint"
        sum_counts = partial(sum_per_key, keys=["feature", "category"])
        self.counts = ChangeTable(
            outputs.spark, outputs.path("counts"), schema, sum_counts
        )
        self.files = AppendTable(
            outputs.spark, outputs.path("files"), "file_name string"
        )

    def merge(self, lines_df: DataFrame, batches: int = 1) -> None:
        """Merge the lines of complete files in up to ``batches`` batches, skipping files that were already processed.

        New files are identified once, by name only. Each batch is a file name range that is pushed down to the scan.
        """
        with temporary_work():
            unprocessed_df = (
                lines_df.select("file_name")
                .distinct()
                .join(self.files.read(), "file_name", "left_anti")
            )
            new_files_df = materialize(
                with_row_number(unprocessed_df, "number", order=["file_name"])
            )
            batch_size = math.ceil((n_files := new_files_df.count()) / batches)
            for start in range(1, n_files + 1, max(batch_size, 1)):
                files_df = new_files_df.filter(
                    col("number").between(start, start + batch_size - 1)
                )
                self._add(
                    filter_by_batch_keys(lines_df, files_df, "file_name"), files_df
                )

    def read(self) -> DataFrame:
        return self.counts.read(as_of=self.files.version())

    def _add(self, lines_df: DataFrame, files_df: DataFrame) -> None:
        valid_df = accepted_rows(
            parse_lines(
                lines_df.select(*LINE_KEY, "line_text").distinct(),
                FEATURES,
                FUNGI.target,
            )
        )
        positive_count = count_if(col("target") == FUNGI.positive)
        counts_df = category_counts(
            valid_df, FEATURES, ["file_name"], n_positive=positive_count, n_files=lit(1)
        )
        version = self.files.version() + 1
        self.counts.commit(counts_df, version)
        self.files.commit(files_df, version)


@job
def merge_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert lab results into the confirmed sightings table, in batches ordered by arrival time."""
    store = ConfirmedSightings(Outputs.at(spark, output_dir))
    sightings_df = SIGHTINGS.read(spark, data_dir)
    store.merge_waiting(sightings_df)
    for batch_df in _split_into_time_batches(
        LAB_RESULTS.read(spark, data_dir), "received_at", batches
    ):
        store.merge(batch_df, sightings_df)
    return store.read()


@job
def merge_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update the stored category counts from unprocessed files, in batches."""
    store = CategoryCounts(Outputs.at(spark, output_dir))
    store.merge(SPECIMEN_LINES.read(spark, data_dir), batches)
    return store.read()


def _split_into_time_batches(
    df: DataFrame, time_column: str, batches: int
) -> Iterator[DataFrame]:
    """Yield all rows in consecutive time ranges with roughly equal row counts. ``time_column`` must be non-null."""
    quantiles = percentile_approx(
        time_column, [(index + 1) / batches for index in range(batches)]
    )
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    for upper_bound in sorted(set(upper_bounds[:-1])):
        in_batch = col(time_column) <= lit(upper_bound).cast(
            df.schema[time_column].dataType
        )
        yield df.filter(in_batch)
        df = df.filter(~in_batch)
    yield df


@job
def refit_with_lab_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    passes: int = 51,
) -> DataFrame:
    """Resume training the latest logistic model on confirmed sightings; write ``logistic_model`` with a new ID."""
    weights_df = catalog.saved_weights(spark, data_dir)
    latest_id = weights_df.agg(F.max("model_id")).first()[0]
    if latest_id is None:
        raise NoModelError("there is no logistic model to train further")
    confirmed_df = resolve_lab_results(
        LAB_RESULTS.read(spark, data_dir), SIGHTINGS.read(spark, data_dir)
    )
    patterns = Patterns.of(confirmed_df, FEATURES)
    refitted_df = resume_gradient_descent(
        patterns,
        weights_df.filter(col("model_id") == latest_id),
        Schedule(rate, passes),
    )
    new_model_df = refitted_df.withColumn("model_id", col("model_id") + 1)
    saved_df = Outputs.at(spark, output_dir).write("logistic_model", new_model_df)
    return saved_df.select("feature", "category", "old_weight", "weight")
