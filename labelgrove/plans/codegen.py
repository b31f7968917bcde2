"""Whole-stage codegen workarounds that keep wide expressions fast.

Spark fuses adjacent operators into one Java method, and the JVM does not JIT-compile methods larger than 8 KB. Two
expressions with a term per feature, or one duplicated by predicate pushdown, are enough to exceed that limit and
run ten times slower.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def with_barrier_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace a column using a single-row generator, which gets its own method and blocks predicate pushdown."""
    return df.drop(name).selectExpr("*", f"explode_outer(array({sql})) AS {name}")


def without_whole_stage_codegen(expr: Column) -> Column:
    """Guard ``expr`` with a no-op lambda, so its projection skips whole-stage codegen and compiles to small methods."""
    return when(F.expr("exists(array(true), always -> always)"), expr)
