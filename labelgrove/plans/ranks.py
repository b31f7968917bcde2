"""Running totals and ranks over groups of any size.

A plain window sorts each group in a single task. This module splits each group into ordered buckets instead. Each
bucket gets an extra offset row holding the total of the preceding buckets, and the window is partitioned by bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from labelgrove.plans.lineage import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add the inclusive running total ``running_X`` and the group total ``total_X`` for each ``X`` in ``sum_cols``.

    ``order`` lists ascending SQL sort expressions that together are unique within a group. ``bucket`` must be
    non-decreasing in that order. If it is omitted, Spark samples range boundaries, at the cost of an extra shuffle.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    if bucket is None:
        partitioned_df = df.repartitionByRange(*by, *map(expr, order))
        df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _bucket")
        )
        if df.rdd.getNumPartitions() == 1:
            # Spark found the data small enough for a single partition, so no bucket offsets are needed.
            running_window = (
                f"{partition_clause} ORDER BY {', '.join(order)} {_CUMULATIVE_FRAME}"
            )
            return df.coalesce(1).selectExpr(
                "* EXCEPT (_bucket)",
                *[
                    f"sum({name}) OVER ({running_window}) AS running_{name}"
                    for name in sum_cols
                ],
                *[
                    f"sum({name}) OVER ({partition_clause}) AS total_{name}"
                    for name in sum_cols
                ],
            )
    else:
        df = df.withColumn("_bucket", bucket)

    # Windows that span a whole group process only one aggregated row per bucket.
    preceding_window = f"{partition_clause} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        df.groupBy(*by, "_bucket")
        .agg(*[expr(f"sum({name}) AS {name}") for name in sum_cols])
        .selectExpr(
            *by,
            "_bucket",
            "true AS _carried",
            *[
                f"sum({name}) OVER ({partition_clause}) AS _total_{name}"
                for name in sum_cols
            ],
            *[f"sum({name}) OVER ({preceding_window}) AS {name}" for name in sum_cols],
        )
    )
    running_window = f"PARTITION BY {', '.join([*by, '_bucket'])} ORDER BY _carried NULLS LAST, {', '.join(order)} {_CUMULATIVE_FRAME}"
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            *[
                f"sum({name}) OVER ({running_window}) AS running_{name}"
                for name in sum_cols
            ],
            *[
                f"max(_total_{name}) OVER ({running_window}) AS total_{name}"
                for name in sum_cols
            ],
        )
        .filter("_carried IS NULL")
        .drop("_bucket", "_carried", *[f"_total_{name}" for name in sum_cols])
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add a bigint column that numbers each group's rows from 1, like ``row_number``."""
    numbered_df = with_running_totals(
        df.selectExpr("*", "1 AS _one"), ["_one"], order, by, bucket
    )
    return numbered_df.withColumnRenamed("running__one", output_col).drop(
        "_one", "total__one"
    )
