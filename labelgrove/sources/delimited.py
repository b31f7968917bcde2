"""Read raw comma-separated files line by line, so that malformed lines can be identified and quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from labelgrove.features import Features
from labelgrove.functions.sql import quote, string_literal_sql
from labelgrove.plans.ranks import with_row_number
from labelgrove.sources.tables import read_files

LINE_KEY = ("file_name", "line_no")

# Field values that are treated as missing.
_MISSING_VALUES_SQL = "('', '?')"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read and numbered per input split, never in a single task. Only line feeds terminate a line.
    """
    lines_df = read_files(spark, path, "text", lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    lines_df = with_row_number(
        lines_df, "line_no", ["read_order"], by=["file_name"], bucket=col("split_start")
    )
    return lines_df.select(*LINE_KEY, "line_text")


def parse_lines(
    lines_df: DataFrame, features: Features, target_header: str
) -> DataFrame:
    """Add ``status``, the categorical features and ``target`` to each line. Also supports streaming DataFrames.

    Lines are split on every comma, with no quote handling or trimming. The status is the first match among
    ``blank``, ``field_count``, ``header`` (the last field is ``target_header``), ``no_target`` and ``ok``.
    Features and target are null unless the status is ``ok``.
    """
    n_features = len(features.categorical)
    split_df = lines_df.selectExpr(
        *LINE_KEY,
        "line_text",
        r"split(IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text), ',') AS fields",
    )
    validated_df = split_df.selectExpr(
        "*",
        f"""CASE WHEN line_text IS NULL OR line_text IN ('', '\\r') THEN 'blank'
                 WHEN size(fields) != {n_features + 1} THEN 'field_count'
                 WHEN fields[{n_features}] = {string_literal_sql(target_header)} THEN 'header'
                 WHEN fields[{n_features}] IN {_MISSING_VALUES_SQL} THEN 'no_target'
                 ELSE 'ok' END AS status""",
    )
    feature_exprs = [
        f"IF(fields[{index}] IN {_MISSING_VALUES_SQL}, {string_literal_sql(features.missing)}, fields[{index}]) AS {quote(name)}"
        for index, name in enumerate(features.categorical)
    ]
    return validated_df.withColumn(
        "fields", expr("IF(status = 'ok', fields, NULL)")
    ).selectExpr(
        *LINE_KEY,
        "line_text",
        "status",
        *feature_exprs,
        f"fields[{n_features}] AS target",
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as a labelled table."""
    return parsed.filter("status = 'ok'").drop("line_text", "status")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines that need manual review, with their text and rejection reason."""
    rejected_df = parsed.filter("status IN ('field_count', 'no_target')")
    return rejected_df.selectExpr(*LINE_KEY, "line_text", "status AS reason")
