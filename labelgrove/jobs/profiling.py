"""Jobs that profile the data before training and detect drift in new sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date

from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    CLASS_NAMES,
    FEATURES,
    FUNGI,
    NUMERIC_FEATURES,
    SPECIMENS,
)
from labelgrove.jobs.registry import job
from labelgrove.operators import measures, patterns, prepare, profile, quality
from labelgrove.plans.lineage import materialize


@job
def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table's shape, class distribution and category frequencies; return a summary of every feature."""
    return catalog.create_specimen_study(spark, data_dir, output_dir).profile


@job
def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimen count, feature count and feature names."""
    return profile.dataset_shape(SPECIMENS.read(spark, data_dir), FEATURES)


@job
def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw target values, numbered in sort order."""
    return profile.distinct_targets(
        SPECIMENS.read(spark, data_dir), FUNGI.target
    ).select("sort_position", "target")


@job
def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct target value with its count, percentage, rank and mapped class name."""
    classes = materialize(
        profile.class_distribution(SPECIMENS.read(spark, data_dir), FUNGI.target)
    )
    encoded = prepare.encode_target(
        classes, "target", prepare.positive_class(classes, "target", FUNGI.positive)
    )
    return encoded.withColumn(
        "class_name", prepare.decode_labels("label", CLASS_NAMES)
    ).selectExpr(
        "target",
        "n",
        "pct",
        "int(rank) AS rank",
        "int(sort_position) AS sort_position",
        "class_name",
    )


@job
def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, missing count, distinct count and mode of each feature over the labelled specimens."""
    counts = profile.category_counts(
        catalog.read_labelled_specimens(spark, data_dir), FEATURES
    )
    return profile.summarize_categories(counts, FEATURES)


@job
def feature_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and poisonous rows per feature and category, ranked by descending frequency."""
    poisonous_count = count_if(col(FUNGI.target) == FUNGI.positive)
    counts = profile.category_counts(
        SPECIMENS.read(spark, data_dir), FEATURES, n_positive=poisonous_count
    )
    return profile.rank_categories(counts).withColumn("rank", col("rank").cast("int"))


@job
def label_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy and Gini impurity of the target per site."""
    return profile.label_impurity(
        SPECIMENS.read(spark, data_dir), FUNGI.target, by=["site_id"]
    )


@job
def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the binary label per region."""
    specimens_with_region = catalog.with_region(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    impurities = profile.label_impurity(specimens_with_region, "label", ["region_name"])
    return impurities.selectExpr("region_name", "n", "entropy AS impurity")


@job
def label_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini impurity of the binary label per habitat."""
    filled = prepare.fill_missing(
        catalog.read_labelled_specimens(spark, data_dir), FEATURES
    )
    return profile.label_impurity(filled, "label", ["habitat"]).selectExpr(
        "habitat", "n", "gini AS impurity"
    )


@job
def describe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, range, mean, standard deviation and exact quartiles of each numeric feature."""
    return measures.describe_measures(
        catalog.read_distinct_measurements(spark, data_dir), NUMERIC_FEATURES
    )


@job
def approx_measurement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric feature per class, using single-pass sketches."""
    labelled = FUNGI.labelled(catalog.read_measured_specimens(spark, data_dir))
    return measures.estimate_percentiles(
        labelled, NUMERIC_FEATURES, (25, 50, 75), by=["label"]
    )


@job
def conflicting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature combinations with conflicting labels, which no model using these features can separate."""
    conflicts = patterns.conflicting_patterns(
        catalog.read_labelled_specimens(spark, data_dir), FEATURES, "specimen_id"
    )
    return conflicts.withColumnRenamed("first_id", "first_specimen_id")


@job
def approx_distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct feature combinations per site, to measure duplication."""
    return patterns.estimate_distinct_patterns(
        SPECIMENS.read(spark, data_dir), FEATURES, by=["site_id"]
    )


@job
def approx_frequent_patterns(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the frequent feature combinations (heavy hitters) that dominate training and metrics."""
    frequent = patterns.frequent_patterns(
        SPECIMENS.read(spark, data_dir), FEATURES, min_share
    )
    return frequent.withColumnRenamed("n", "n_estimate")


@job
def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in new sightings absent from the labelled specimens; both models silently ignore them."""
    sightings = catalog.read_distinct_sightings(spark, data_dir, "received_at")
    labelled = catalog.read_labelled_specimens(spark, data_dir)
    return quality.unseen_categories(
        sightings, labelled, FEATURES, first_day=to_date(F.min("received_at"))
    )


@job
def regional_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category drift (0 to 1) between new sightings and the labelled specimens, per region and feature."""
    sightings = catalog.with_region(
        catalog.read_distinct_sightings(spark, data_dir, "site_id"), data_dir
    )
    return quality.category_drift(
        sightings,
        catalog.read_labelled_specimens(spark, data_dir),
        FEATURES,
        "region_name",
    )
