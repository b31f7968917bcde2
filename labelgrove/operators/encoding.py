"""Vocabularies and one-hot encoding. Categorical columns may contain free text, so cardinality is unbounded."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    desc,
    expr,
    octet_length,
    row_number,
    size,
    when,
)

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.sql import array_sql
from labelgrove.plans.codegen import with_barrier_column
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import INLINE_ROWS, collect_if_small
from labelgrove.plans.lineage import local_table, materialize
from labelgrove.plans.ranks import with_row_number

CATEGORY_KEY = ("feature_index", "category")

# Spark scans map literals linearly, so cap the number of categories inlined per feature.
_MAX_INLINE_CATEGORIES = 256
_MAX_INLINE_CATEGORY_BYTES = 1024


def fit_vocabulary(df: DataFrame, features: Features) -> DataFrame:
    """Return each distinct ``feature`` and ``category`` with its ``name`` and ``position``.

    Positions start at 0 and are ordered by feature index, then by category.
    """
    pairs = with_row_number(
        features.category_pairs(df).distinct(), "number", order=CATEGORY_KEY
    )
    return pairs.withColumn("feature", features.name_of()).selectExpr(
        "number - 1 AS position",
        "feature",
        "category",
        "concat(feature, '_', category) AS name",
    )


def look_up_categories(
    df: DataFrame,
    features: Features,
    lookup_df: DataFrame,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the array ``output_col``, holding the ``value_col`` of each of the row's categories, or null if unmatched.

    ``lookup_df`` has one row per ``feature`` and ``category``. A small table is inlined as literals, so the lookup is
    a projection, plus a broadcast join for each feature with hundreds of categories. For a large table, only the most
    frequent categories in ``df`` are inlined, and only rows containing other categories go through joins. Streaming
    DataFrames are supported.
    """
    df = features.pack(df)
    entries = lookup_df.select(
        features.index_of().alias("feature_index"),
        "category",
        col(value_col).alias("value"),
    )
    value_type = entries.schema["value"].dataType.simpleString()

    def build_lookup_sql(
        inline_entries: Iterable[tuple], joined_indices: Sequence[int] = ()
    ) -> tuple[str, str]:
        """Build SQL for the value array and for a predicate checking that all of a row's categories are inlined."""
        by_feature = _group_by_feature(inline_entries)
        value_exprs, predicates = [], ["true"]
        for index in range(len(features.categorical)):
            if index in joined_indices:
                value_exprs.append(f"_value_{index}")
                continue
            # Free text is long and rarely repeats, so sort it to the end of the map.
            categories = sorted(
                by_feature[index], key=lambda category: len(category or "")
            )
            map_keys = array_sql(categories, "string")
            map_values = array_sql(
                [by_feature[index][category] for category in categories], value_type
            )
            value_exprs.append(
                f"map_from_arrays({map_keys}, {map_values})[get({CATEGORICAL_COL}, {index})]"
            )
            predicates.append(
                f"array_contains({map_keys}, get({CATEGORICAL_COL}, {index}))"
            )
        return (
            f"CAST(array({', '.join(value_exprs)}) AS array<{value_type}>)",
            " AND ".join(predicates),
        )

    local_entries = collect_if_small(entries)
    if local_entries is not None:
        mappings = _group_by_feature(local_entries)
        high_cardinality = [
            index
            for index in range(len(features.categorical))
            if len(mappings[index]) > _MAX_INLINE_CATEGORIES
        ]
        for index in high_cardinality:
            feature_lookup = local_table(
                df.sparkSession,
                mappings[index].items(),
                f"category string, value {value_type}",
            )
            df = _join_feature(df, index, feature_lookup, known_small=True)
        resolved = with_barrier_column(
            df, output_col, build_lookup_sql(local_entries, high_cardinality)[0]
        )
        return resolved.drop(*[f"_value_{index}" for index in high_cardinality])

    entries = materialize(entries)
    if df.isStreaming:
        return _look_up_in_stream(df, len(features.categorical), entries, output_col)
    values_sql, covered_sql = build_lookup_sql(
        _most_frequent_categories(df, features)
        .join(entries, list(CATEGORY_KEY), "left")
        .collect()
    )
    flagged = with_barrier_column(df, "_covered", covered_sql)
    frequent_df = flagged.filter("_covered").drop("_covered")
    rare_df = flagged.filter("NOT _covered").drop("_covered")
    pairs = features.category_pairs(
        materialize(rare_df.select(CATEGORICAL_COL).distinct()), CATEGORICAL_COL
    )
    ordered_values = expr(
        "array_sort(collect_list(struct(feature_index, value))).value"
    ).alias(output_col)
    resolved = materialize(
        lookup_join(pairs, entries, CATEGORY_KEY)
        .groupBy(CATEGORICAL_COL)
        .agg(ordered_values)
    )
    return with_barrier_column(frequent_df, output_col, values_sql).unionByName(
        lookup_join(rare_df, resolved, [CATEGORICAL_COL])
    )


def _look_up_in_stream(
    df: DataFrame, width: int, entries: DataFrame, output_col: str
) -> DataFrame:
    """Look up categories with one stream-static join per feature, since frequencies cannot be computed up front."""
    for index in range(width):
        df = _join_feature(df, index, entries.filter(f"feature_index = {index}"))
    value_cols = [f"_value_{index}" for index in range(width)]
    return df.withColumn(output_col, array(value_cols)).drop(*value_cols)


def _join_feature(
    df: DataFrame, index: int, entries: DataFrame, known_small: bool = False
) -> DataFrame:
    """Join one feature's lookup ``entries`` on category, adding their ``value`` as ``_value_<index>``."""
    feature_lookup = entries.selectExpr(
        "category AS _category", f"value AS _value_{index}"
    )
    keyed = df.withColumn("_category", col(CATEGORICAL_COL)[index])
    return lookup_join(
        keyed, feature_lookup, ["_category"], known_small=known_small
    ).drop("_category")


def _group_by_feature(entries: Iterable[tuple]) -> dict[int, dict]:
    by_feature = defaultdict(dict)
    for index, category, value in entries:
        by_feature[index][category] = value
    return by_feature


def _most_frequent_categories(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's most frequent categories, within the inlining limits on count and byte length."""
    top_k = min(_MAX_INLINE_CATEGORIES, INLINE_ROWS.of(df.sparkSession))
    pairs = features.category_pairs(df).filter(
        octet_length("category") <= _MAX_INLINE_CATEGORY_BYTES
    )
    # Spark applies the rank limit within each task before the shuffle, so no task receives all of a feature's categories.
    rank = row_number().over(
        Window.partitionBy("feature_index").orderBy(desc("count"), "category")
    )
    return (
        pairs.groupBy(*CATEGORY_KEY)
        .count()
        .withColumn("place", rank)
        .filter(col("place") <= top_k)
        .select(*CATEGORY_KEY)
    )


def with_one_hot_positions(
    df: DataFrame, features: Features, vocabulary: DataFrame
) -> DataFrame:
    """Add ``positions`` (active one-hot indices, ascending) and ``n_unseen`` (count of out-of-vocabulary categories)."""
    indexed = look_up_categories(df, features, vocabulary, "position", "positions")
    # array_compact is slow and few rows need it. For an absent value, array_contains returns null if any element is null.
    has_unseen = array_contains("positions", -1).isNull()
    compacted = when(has_unseen, array_compact("positions")).otherwise(col("positions"))
    encoded = indexed.withColumn("positions", compacted)
    return encoded.withColumn("n_unseen", len(features.categorical) - size("positions"))


def design_matrix_entries(
    df: DataFrame, features: Features, vocabulary: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the non-zero design matrix entries as ``position`` and ``x``.

    Numeric features take the first positions, and a missing numeric value has a null ``x``.
    """
    n_numeric = len(features.numeric)
    slots_sql = f"concat(array_repeat(bigint(NULL), {n_numeric}), positions)"
    entries = (
        with_one_hot_positions(df, features, vocabulary)
        .selectExpr(*keep_cols, NUMERIC_COL, f"posexplode({slots_sql}) AS (slot, hot)")
        .selectExpr(
            *keep_cols,
            f"coalesce(hot + {n_numeric}, slot) AS position",
            f"IF(hot IS NULL, {NUMERIC_COL}[slot], 1) AS x",
        )
    )
    return entries.filter("x IS DISTINCT FROM 0")
