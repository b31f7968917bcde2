"""Size limits, and the checks that guard everything this library collects or broadcasts.

Each limit is a session setting. All but the last only select an execution strategy and do not affect results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from labelgrove.errors import TooLargeError
from labelgrove.functions.sql import quote


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table or weight vector.
BROADCAST_BYTES = Limit("spark.labelgrove.maxBroadcastBytes", 32 * 2**20)
# Maximum number of model rows to collect and inline in a query plan as literals.
INLINE_ROWS = Limit("spark.labelgrove.maxInlineRows", 5_000)
# Maximum number of rows per group that a single task holds in memory.
GROUP_ROWS = Limit("spark.labelgrove.maxGroupRows", 100_000)
# Maximum number of classes, models or held-out groups; each one widens the query plan.
DISTINCT_KEYS = Limit("spark.labelgrove.maxDistinctKeys", 10_000)

# A table with any row above this size is never collected, regardless of its row count.
_INLINE_ROW_BYTES = 16 * 2**10


def _field_bytes_sql(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + 4 * coalesce(octet_length(to_json({name})), 0)"


def _row_bytes_sql(df: DataFrame) -> str:
    return " + ".join(["8L", *map(_field_bytes_sql, df.schema)])


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    size_bytes = df.selectExpr(f"coalesce(sum({_row_bytes_sql(df)}), 0)").first()[0]
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return None if a row or byte limit is exceeded. Fetches a bounded amount of data."""
    spark = df.sparkSession
    max_rows = INLINE_ROWS.of(spark)
    size_sql = _row_bytes_sql(df)
    sized_df = df.selectExpr(
        f"{size_sql} AS size",
        f"IF({size_sql} <= {_INLINE_ROW_BYTES}, struct(*), NULL) AS row",
    )
    fetched = sized_df.take(max_rows + 1)
    if len(fetched) > max_rows or any(row is None for _, row in fetched):
        return None
    return (
        [row for _, row in fetched]
        if sum(size for size, _ in fetched) <= BROADCAST_BYTES.of(spark)
        else None
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, or raise a ``TooLargeError`` with ``description`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"more than {max_rows} {description}")
    return rows


def distinct_keys(df: DataFrame, column_name: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as the class labels."""
    values_df = (
        df.selectExpr(f"{quote(column_name)} AS value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    description = f"distinct values in column {column_name}; raise {DISTINCT_KEYS.setting} if that is intended"
    return sorted(
        row.value
        for row in collect_at_most(
            values_df, DISTINCT_KEYS.of(df.sparkSession), description
        )
    )
