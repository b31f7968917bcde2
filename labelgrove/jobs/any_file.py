"""Run the classification study on an arbitrary labelled file instead of the built-in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from labelgrove.errors import InputError
from labelgrove.features import Features
from labelgrove.jobs.registry import job
from labelgrove.operators.prepare import positive_class
from labelgrove.plans.lineage import stage
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.tables import read_files
from labelgrove.study import Dataset, Study

_ROW_ID = "_row_id"


@job
def study_file(
    spark: SparkSession,
    path: str,
    target: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    id_column: str | None = None,
    positive: str | None = None,
    missing: str = "missing",
    feature_columns: str | None = None,
    trainer: str = "converged",
) -> DataFrame:
    """Run the full study on any labelled file or directory.

    ``feature_columns`` is a comma-separated list that defaults to all columns except the ID and the target. CSV files
    need a header, and ``?`` or an empty field is treated as missing. If ``positive`` is omitted or not found in the
    data, the maximum target value is the positive class. Without an ID column, row IDs are generated in read order,
    so the split is reproducible only with the same files and settings. The logistic ``trainer`` is descent,
    stochastic or converged; only converged is invariant to the scale of numeric features.
    """
    options = (
        {"header": True, "inferSchema": True, "nullValue": "?"}
        if file_format == "csv"
        else {}
    )
    df = read_files(spark, path, file_format, **options)
    missing_cols = [
        name for name in (target, id_column) if name and name not in df.columns
    ]
    if missing_cols:
        raise InputError(f"{path}: no column {' or '.join(missing_cols)}")
    default_feature_cols = [
        name for name in df.columns if name not in (target, id_column)
    ]
    features = Features.infer(
        df,
        feature_columns.split(",") if feature_columns else default_feature_cols,
        missing,
    )
    if id_column is None:
        df = stage(df.withColumn(_ROW_ID, monotonically_increasing_id()))
    positive = positive_class(df, target, positive)
    dataset = Dataset(
        id_column or _ROW_ID,
        target,
        positive,
        features,
        {0: f"not {positive}", 1: str(positive)},
    )
    return Study(df, dataset, Outputs.at(spark, output_dir), trainer=trainer).run()
