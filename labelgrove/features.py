"""Feature column specification shared by all operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, when
from pyspark.sql.types import NumericType, StringType

from labelgrove.errors import InputError
from labelgrove.functions.sql import constant_array, quote, string_literal_sql

CATEGORICAL_COL = "_categories"
NUMERIC_COL = "_measures"
# SQL predicate that is true when a packed row has no missing or infinite numeric features.
ALL_NUMERIC_FINITE = (
    f"forall({NUMERIC_COL}, value -> (abs(value) < double('inf')) IS TRUE)"
)


@dataclass(frozen=True)
class Features:
    """Feature column names and the placeholder category for missing values.

    A feature's *index* is its position in ``categorical + numeric``; ties are broken by lowest index. Operators work
    on two array columns, ``CATEGORICAL_COL`` and ``NUMERIC_COL``, to keep query plans small regardless of table width.
    """

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    missing: str = "missing"

    @classmethod
    def infer(
        cls, df: DataFrame, columns: Sequence[str], missing: str = "missing"
    ) -> Features:
        """Infer from the schema whether each given column is a categorical or numeric feature."""
        dtypes = {field.name: field.dataType for field in df.schema}
        invalid_cols = [
            name
            for name in columns
            if not isinstance(dtypes.get(name), StringType | NumericType)
        ]
        if invalid_cols:
            raise InputError(
                f"features must be string or numeric columns: {', '.join(invalid_cols)}"
            )
        return cls(
            tuple(name for name in columns if isinstance(dtypes[name], StringType)),
            tuple(name for name in columns if isinstance(dtypes[name], NumericType)),
            missing,
        )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def name_of(self, index_col: str = "feature_index") -> Column:
        """Map a column of feature indices to feature names."""
        return constant_array(self.names, "string")[col(index_col)]

    def index_of(self, name_col: str = "feature") -> Column:
        """Map a column of feature names to feature indices. Unknown names map to null."""
        position = array_position(constant_array(self.names, "string"), col(name_col))
        return when(position > 0, position - 1).cast("int")

    def pack(self, df: DataFrame) -> DataFrame:
        """Add the two feature array columns if absent. Null categories become ``missing``; NaN becomes null."""
        if CATEGORICAL_COL in df.columns:
            return df
        categorical_sql = ", ".join(
            f"coalesce({quote(name)}, {string_literal_sql(self.missing)})"
            for name in self.categorical
        )
        numeric_sql = ", ".join(
            f"nanvl(double({quote(name)}), double(NULL))" for name in self.numeric
        )
        return df.selectExpr(
            "*",
            f"CAST(array({categorical_sql}) AS array<string>) AS {CATEGORICAL_COL}",
            f"CAST(array({numeric_sql}) AS array<double>) AS {NUMERIC_COL}",
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the ``CATEGORICAL_COL`` array with one column per categorical feature, preserving column order."""
        feature_exprs = [
            f"{CATEGORICAL_COL}[{index}] AS {quote(name)}"
            for index, name in enumerate(self.categorical)
        ]
        quoted_cols = [quote(name) for name in df.columns]
        position = df.columns.index(CATEGORICAL_COL)
        return df.selectExpr(
            *quoted_cols[:position], *feature_exprs, *quoted_cols[position + 1 :]
        )

    def category_pairs(self, df: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Unpivot the categorical features to long format: ``keep_cols``, ``feature_index`` and ``category``."""
        return _explode_features(
            self.pack(df), CATEGORICAL_COL, "category", len(self.categorical), keep_cols
        )

    def measure_pairs(self, df: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Unpivot the numeric features to long format: ``keep_cols``, ``feature_index`` and ``value``."""
        exploded_df = _explode_features(
            self.pack(df), NUMERIC_COL, "value", len(self.numeric), keep_cols
        )
        return exploded_df.withColumn(
            "feature_index", expr(f"feature_index + {len(self.categorical)}")
        )


def _explode_features(
    df: DataFrame,
    array_col: str,
    value_col: str,
    n_features: int,
    keep_cols: Sequence[str | Column],
) -> DataFrame:
    # posexplode_outer stops Catalyst from inferring a size filter, which would build every array twice.
    generator = "posexplode_outer" if n_features else "posexplode"
    return df.select(
        *keep_cols, expr(f"{generator}({array_col}) AS (feature_index, {value_col})")
    )
