"""Specimen ingestion jobs: parse raw files, clean the labelled table and validate its category codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from labelgrove.jobs.catalog import (
    CLASS_NAMES,
    CODE_BOOK,
    FEATURES,
    FUNGI,
    SPECIMEN_LINES,
    SPECIMENS,
    CATEGORICAL_COLUMNS,
)
from labelgrove.jobs.registry import job
from labelgrove.operators import prepare
from labelgrove.operators.quality import check_categories
from labelgrove.plans.lineage import stage
from labelgrove.sources.delimited import (
    LINE_KEY,
    accepted_rows,
    parse_lines,
    read_lines,
    rejected_lines,
)
from labelgrove.sources.outputs import Outputs


@job
def ingest_specimen_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Validate raw lines against the 23-field schema and write the ``labelled`` and ``quarantine`` tables.

    Lines are read from ``deliveries``, a directory of text files, or from the ``specimen_lines`` table if it is
    omitted. Every line is returned with its status so that the output can be reconciled with the input.
    """
    if deliveries:
        lines = read_lines(spark, deliveries)
    else:
        lines = (
            SPECIMEN_LINES.read(spark, data_dir)
            .select(*LINE_KEY, "line_text")
            .distinct()
        )
    parsed_df = stage(parse_lines(lines, FEATURES, FUNGI.target))
    Outputs.at(spark, output_dir).write_all(
        labelled=accepted_rows(parsed_df), quarantine=rejected_lines(parsed_df)
    )
    return parsed_df.drop("line_text")


@job
def load_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``clean`` table with nulls filled, 0/1 labels and class names; ``quarantine`` rows without a target."""
    specimens = SPECIMENS.read(spark, data_dir)
    positive = prepare.positive_class(specimens, FUNGI.target, FUNGI.positive)
    cleaned_df = prepare.fill_missing(
        prepare.encode_target(specimens, FUNGI.target, positive), FEATURES
    ).select(
        "specimen_id",
        *CATEGORICAL_COLUMNS,
        col(FUNGI.target).alias("target"),
        "label",
        prepare.decode_labels("label", CLASS_NAMES).alias("class_name"),
    )
    return Outputs.at(spark, output_dir).write_all(
        clean=cleaned_df, quarantine=FUNGI.unlabelled(specimens)
    )["clean"]


@job
def validate_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feature values that are not in the code book; write ``valid`` rows and ``quarantine`` the rest."""
    valid_df, invalid_df = check_categories(
        SPECIMENS.read(spark, data_dir), FEATURES, CODE_BOOK.read(spark, data_dir)
    )
    output_tables = Outputs.at(spark, output_dir).write_all(
        valid=valid_df, quarantine=invalid_df
    )
    return (
        output_tables["quarantine"]
        .select("specimen_id", inline("violations"))
        .groupBy("feature", "category")
        .agg(count("*").alias("n"), F.min("specimen_id").alias("first_specimen_id"))
    )
