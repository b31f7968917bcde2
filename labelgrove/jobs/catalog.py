"""Table definitions and shared readers for the fungus study."""

from pyspark.sql import DataFrame, SparkSession

from labelgrove.features import Features
from labelgrove.operators.splits import stratified_split
from labelgrove.operators.tree.nodes import nodes_from_splits
from labelgrove.plans.joins import lookup_join
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.tables import Table
from labelgrove.study import Dataset, Study

# Categorical features of a specimen or sighting, in column order.
CATEGORICAL_COLUMNS = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
)
# Numeric features of a measured specimen, in column order.
NUMERIC_COLUMNS = (
    "cap_diameter_mm",
    "stalk_height_mm",
    "spore_length_um",
    "weight_g",
    "gill_count",
)

# Study-specific strings: the missing-value placeholder, class names and branch labels for printed trees.
MISSING = "faltante"
CLASS_NAMES = {0: "Comestible", 1: "Venenoso"}
BRANCH_LABELS = ("Si", "No")

FEATURES = Features(CATEGORICAL_COLUMNS, missing=MISSING)
NUMERIC_FEATURES = Features(numeric=NUMERIC_COLUMNS)
MIXED_FEATURES = Features(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, MISSING)
FUNGI = Dataset("specimen_id", "poisonous", "p", FEATURES, CLASS_NAMES, BRANCH_LABELS)

CATEGORICAL_DDL = ", ".join(f"{name} string" for name in CATEGORICAL_COLUMNS)

SPECIMENS = Table(
    "specimens",
    f"specimen_id bigint, site_id bigint, {CATEGORICAL_DDL}, poisonous string",
)
SPECIMEN_LINES = Table(
    "specimen_lines", "file_name string, line_no bigint, line_text string"
)
MEASUREMENTS = Table(
    "measurements",
    "specimen_id bigint, cap_diameter_mm double, stalk_height_mm double, spore_length_um double, weight_g double,"
    " gill_count int",
)
SIGHTINGS = Table(
    "sightings",
    f"sighting_id bigint, site_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, {CATEGORICAL_DDL}",
)
LAB_RESULTS = Table(
    "lab_results",
    "result_id bigint, sighting_id bigint, tested_at timestamp_ntz, received_at timestamp_ntz, poisonous string",
)
SITES = Table("sites", "site_id bigint, region_name string")
CODE_BOOK = Table("code_book", "feature string, category string")
SAVED_TREES = Table(
    "saved_trees",
    "model_id bigint, node_id string, feature string, category string, class_if_true int, class_if_false int",
)
SAVED_WEIGHTS = Table(
    "saved_weights", "model_id bigint, feature string, category string, weight double"
)
EMBEDDINGS = Table("embeddings", "embedding array<double>, label int")


def read_labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the specimens that have a target, with ``label`` set to 1 for poisonous."""
    return FUNGI.labelled(SPECIMENS.read(spark, data_dir))


def read_specimens_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled specimens and add a stratified ``split`` column."""
    return stratified_split(read_labelled_specimens(spark, data_dir), "specimen_id")


def read_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per measured specimen. Duplicates are exact, so a hash aggregate drops them before the shuffle."""
    return (
        MEASUREMENTS.read(spark, data_dir)
        .select("specimen_id", *NUMERIC_COLUMNS)
        .distinct()
    )


def read_measured_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join specimens, labelled or not, to their measurements."""
    return SPECIMENS.read(spark, data_dir).join(
        read_distinct_measurements(spark, data_dir), "specimen_id"
    )


def read_distinct_sightings(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read deduplicated sightings, selecting the ID, ``extra_cols`` and the feature columns."""
    return (
        SIGHTINGS.read(spark, data_dir)
        .select("sighting_id", *extra_cols, *CATEGORICAL_COLUMNS)
        .distinct()
    )


def with_region(df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``region_name``, which is null if the site or its region is unknown. Supports streaming DataFrames."""
    return lookup_join(
        df,
        SITES.read(df.sparkSession, data_dir).select("site_id", "region_name"),
        ["site_id"],
    )


def saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trees saved by earlier studies as a node table."""
    return nodes_from_splits(SAVED_TREES.read(spark, data_dir))


def saved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logistic models saved by earlier studies as a weight table."""
    return SAVED_WEIGHTS.read(spark, data_dir).select(
        "model_id", "feature", "category", "weight"
    )


def create_specimen_study(
    spark: SparkSession, data_dir: str, output_dir: str | None, trainer: str = "descent"
) -> Study:
    return Study(
        SPECIMENS.read(spark, data_dir),
        FUNGI,
        Outputs.at(spark, output_dir),
        trainer=trainer,
    )
