"""Input tables, validated against a declared schema before processing starts."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from labelgrove.errors import InputError

# Types in the same family are treated as compatible.
_TYPE_FAMILIES = (
    IntegralType,
    FloatType | DoubleType,
    TimestampType | TimestampNTZType,
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )


def validate_schema(df: DataFrame, schema: str, source_name: str) -> None:
    """Raise an ``InputError`` listing any declared columns that are missing or have an incompatible type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in StructType.fromDDL(schema):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise InputError(f"{source_name}: {'; '.join(errors)}")


def read_files(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Read a file or directory in any format that Spark supports, raising an ``InputError`` on failure."""
    try:
        return spark.read.load(path, format=file_format, **options)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"cannot read {path} as {file_format}") from error


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``NAME.parquet``, with its required columns as a DDL schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = f"{data_dir}/{self.name}.parquet"
        df = read_files(spark, path)
        validate_schema(df, self.schema, path)
        return df

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream the table with its declared schema. Files added to its directory are read in later micro-batches."""
        if read_files(
            spark, f"{data_dir}/{self.name}.parquet", schema=self.schema
        ).inputFiles():
            self.read(spark, data_dir)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")
