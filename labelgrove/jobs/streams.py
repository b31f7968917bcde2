"""Structured Streaming jobs.

Each job reads its table as a file stream. By default it processes all available files and stops; rerunning with the
same ``output_dir`` resumes from the checkpoint. With an ``interval`` such as ``'1 minute'``, it keeps running.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    FEATURES,
    FUNGI,
    LAB_RESULTS,
    SIGHTINGS,
    SPECIMEN_LINES,
    SPECIMENS,
)
from labelgrove.jobs.registry import job
from labelgrove.jobs.trees import round_gain
from labelgrove.jobs.updates import RESULT_PRECEDENCE
from labelgrove.operators.scoring import select_latest_model, predict_with_both
from labelgrove.sources.outputs import Outputs
from labelgrove.streaming import ingest, learning, monitoring, scoring


def _load_latest_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return select_latest_model(
        catalog.saved_trees(spark, data_dir)
    ), select_latest_model(catalog.saved_weights(spark, data_dir))


@job
def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid input lines to ``labelled`` and invalid ones to ``quarantine``; return status counts per file."""
    lines = SPECIMEN_LINES.read_stream(spark, data_dir)
    return ingest.ingest_lines(
        lines, FEATURES, FUNGI.target, Outputs.at(spark, output_dir), interval
    ).finish()


@job
def stream_classify_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify deduplicated sightings with the latest tree and logistic models, and append them to ``predictions``."""
    sightings = SIGHTINGS.read_stream(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    tree, weights = _load_latest_models(spark, data_dir)
    return scoring.classify_rows(
        sightings, "sighting_id", tree, weights, FEATURES, outputs, interval
    ).finish()


@job
def stream_feature_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running summary statistics for every feature of the incoming sightings."""
    sightings = SIGHTINGS.read_stream(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    return monitoring.profile_features(
        sightings, "sighting_id", FEATURES, outputs, interval
    ).finish()


@job
def stream_daily_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count sightings the latest logistic model classifies as poisonous per day and region, including late arrivals."""
    sightings = catalog.with_region(SIGHTINGS.read_stream(spark, data_dir), data_dir)
    weights = select_latest_model(catalog.saved_weights(spark, data_dir))
    outputs = Outputs.at(spark, output_dir)
    daily_counts = scoring.daily_positives(
        sightings, "sighting_id", "region_name", weights, FEATURES, outputs, interval
    ).finish()
    return daily_counts.withColumnRenamed("n_positive", "n_poisonous")


@job
def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join sightings with lab results, in either arrival order, and maintain the latest models' confusion matrices."""
    sightings = SIGHTINGS.read_stream(spark, data_dir)
    lab_results = FUNGI.labelled(LAB_RESULTS.read_stream(spark, data_dir))
    (tree, weights), outputs = _load_latest_models(spark, data_dir), Outputs.at(
        spark, output_dir
    )
    predict = partial(predict_with_both, nodes=tree, weights=weights, features=FEATURES)
    stream = monitoring.track_confusion(
        sightings,
        predict,
        lab_results,
        "sighting_id",
        RESULT_PRECEDENCE,
        outputs,
        interval,
    )
    return stream.finish()


@job
def stream_best_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each region's best single split rule as labelled specimens arrive."""
    labelled = catalog.with_region(
        FUNGI.labelled(SPECIMENS.read_stream(spark, data_dir)), data_dir
    )
    outputs = Outputs.at(spark, output_dir)
    rules = learning.track_best_rules(
        labelled, "region_name", FEATURES, outputs, interval
    ).finish()
    return rules.withColumn("gain", round_gain(col("gain")))


@job
def stream_logistic_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Train a logistic model incrementally as labelled specimens arrive, saving ``weights`` after each micro-batch."""
    labelled = FUNGI.labelled(SPECIMENS.read_stream(spark, data_dir))
    outputs = Outputs.at(spark, output_dir)
    return (
        learning.train_incrementally(
            labelled, "specimen_id", FEATURES, outputs, interval
        )
        .finish()
        .drop("model_id")
    )
