"""Training data preparation jobs: label encoding, splits, folds, partitions and one-hot encoding."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    CLASS_NAMES,
    FEATURES,
    FUNGI,
    MIXED_FEATURES,
    SPECIMENS,
    CATEGORICAL_COLUMNS,
)
from labelgrove.jobs.registry import job
from labelgrove.operators import encoding, prepare, splits
from labelgrove.sources.outputs import Outputs


@job
def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the specimens' missing feature values with a dedicated category, without dropping rows."""
    return prepare.fill_missing(SPECIMENS.read(spark, data_dir), FEATURES).select(
        "specimen_id", *CATEGORICAL_COLUMNS, FUNGI.target
    )


@job
def encode_target(
    spark: SparkSession, data_dir: str, target: str = "habitat", preferred: str = "p"
) -> DataFrame:
    """Encode a column with any number of classes as 0/1; 1 is ``preferred`` if present, otherwise the maximum class."""
    specimens = SPECIMENS.read(spark, data_dir)
    positive = prepare.positive_class(specimens, target, preferred)
    return prepare.encode_target(specimens, target, positive).select(
        "specimen_id",
        col(target).alias("target"),
        lit(positive).cast("string").alias("positive_class"),
        "label",
    )


@job
def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled specimen's label with its display name."""
    class_name = prepare.decode_labels("label", CLASS_NAMES).alias("class_name")
    return catalog.read_labelled_specimens(spark, data_dir).select(
        "specimen_id", "label", class_name
    )


@job
def partition_by_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "stalk_root",
    category: str = "m",
) -> DataFrame:
    """Write the specimens that match a category to ``passing`` and all others to ``failing``."""
    condition = prepare.has_category(column, category)
    return _write_branches(
        SPECIMENS.read(spark, data_dir), condition, Outputs.at(spark, output_dir)
    )


@job
def partition_by_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "cap_diameter_mm",
    threshold: float = 60.0,
) -> DataFrame:
    """Write the measurements at or above a threshold to ``passing`` and all others to ``failing``."""
    condition = prepare.meets_threshold(column, threshold)
    return _write_branches(
        catalog.read_distinct_measurements(spark, data_dir),
        condition,
        Outputs.at(spark, output_dir),
    )


def _write_branches(df: DataFrame, condition: Column, outputs: Outputs) -> DataFrame:
    passing, failing = outputs.write_all(
        **prepare.split_by_condition(df, condition)._asdict()
    ).values()
    return passing.selectExpr("specimen_id", "true AS branch").union(
        failing.selectExpr("specimen_id", "false")
    )


@job
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled specimens to deterministic, stratified 70/15/15 splits with exact sizes."""
    return catalog.read_specimens_with_split(spark, data_dir).select(
        "specimen_id", "label", "split"
    )


@job
def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split approximately 70/15/15 by id hash, so that assignments stay stable as the table grows."""
    labelled = catalog.read_labelled_specimens(spark, data_dir)
    return splits.hash_split(labelled, "specimen_id").select(
        "specimen_id", "label", "split"
    )


@job
def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and poisonous rows in each split, to verify split sizes and class proportions."""
    return splits.split_sizes(catalog.read_specimens_with_split(spark, data_dir))


@job
def select_split(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    """Return the features and labels of one split."""
    split_df = splits.select_split(
        catalog.read_specimens_with_split(spark, data_dir), split
    )
    return prepare.fill_missing(split_df, FEATURES).select(
        "specimen_id", *CATEGORICAL_COLUMNS, "label"
    )


@job
def stratified_kfold(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign the labelled specimens to stratified folds of equal size."""
    labels = catalog.read_labelled_specimens(spark, data_dir).select(
        "specimen_id", "label"
    )
    return splits.stratified_folds(labels, "specimen_id", folds)


@job
def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed one-hot vocabulary, fitted on the train split only."""
    vocabulary = _fit_train_vocabulary(
        catalog.read_specimens_with_split(spark, data_dir)
    )
    return vocabulary.withColumn("position", col("position").cast("int"))


@job
def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured specimens' sparse design matrix: five numeric features, then the train vocabulary."""
    vocabulary = _fit_train_vocabulary(
        catalog.read_specimens_with_split(spark, data_dir)
    )
    measured = catalog.read_measured_specimens(spark, data_dir)
    entries = encoding.design_matrix_entries(
        measured, MIXED_FEATURES, vocabulary, "specimen_id"
    )
    return entries.withColumn("position", col("position").cast("int"))


@job
def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``vocabulary`` and one table per split with labels, categories and one-hot positions."""
    outputs = Outputs.at(spark, output_dir)
    specimens_with_split = catalog.read_specimens_with_split(spark, data_dir)
    vocabulary = outputs.write(
        "vocabulary", _fit_train_vocabulary(specimens_with_split)
    )
    encoded = encoding.with_one_hot_positions(
        prepare.fill_missing(specimens_with_split, FEATURES), FEATURES, vocabulary
    )
    examples = encoded.select(
        "specimen_id", "split", "label", *CATEGORICAL_COLUMNS, "positions", "n_unseen"
    )
    written = outputs.write_all(
        **{split: examples.filter(col("split") == split) for split in splits.SPLITS},
        unlabelled=FUNGI.unlabelled(SPECIMENS.read(spark, data_dir)),
    )
    return reduce(
        DataFrame.union, (written[split] for split in splits.SPLITS)
    ).selectExpr(
        "specimen_id",
        "split",
        "label",
        "array_join(CAST(positions AS array<string>), ',') AS positions",
        "n_unseen",
    )


def _fit_train_vocabulary(specimens_with_split: DataFrame) -> DataFrame:
    return encoding.fit_vocabulary(
        splits.select_split(specimens_with_split, "train"), FEATURES
    )
