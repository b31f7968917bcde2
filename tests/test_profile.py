import math

import numpy as np
import pytest

from labelgrove import Features
from labelgrove.features import NUMERIC_COL
from labelgrove.operators import measures, patterns, profile, quality
from tests.helpers import as_tuples, assert_same_rows

TINY_FEATURES = Features(("color", "size"))
ONE_MEASURE = Features(numeric=("x",))


def test_summary_counts_missing_as_category_and_breaks_ties_lexicographically(tiny):
    summary = profile.summarize_categories(
        profile.category_counts(tiny.filter("row_id > 1"), TINY_FEATURES), TINY_FEATURES
    )
    assert_same_rows(summary, [("color", 7, 1, 4, "a", 2), ("size", 7, 0, 2, "s", 4)])


def test_percentages_round_half_to_even(spark, either_size):
    df = spark.range(801).selectExpr(
        "CASE WHEN id = 1 THEN 'a' WHEN id > 1 THEN 'b' END AS target"
    )
    assert_same_rows(
        profile.class_distribution(df, "target"),
        [("a", 1, 0.12, 2, 1), ("b", 799, 99.88, 1, 2)],
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [("abc", (3, 3, math.log2(3), 2 / 3)), ("aaa", (3, 1, 0, 0)), ("", (0, 0, 0, 0))],
)
def test_label_impurity_of_whole_table(table, labels, expected):
    assert_same_rows(
        profile.label_impurity(table(labels, "target string"), "target"), [expected]
    )


def test_quartiles_are_exact_with_a_hot_value(table, either_size):
    finite = [*np.random.default_rng(1).normal(size=201).tolist(), *[0.25] * 101]
    df = table([(value,) for value in [*finite, None, math.nan, math.inf]], "x double")
    quantiles = np.quantile(finite, [0, 0.25, 0.5, 0.75, 1])
    expected = ("x", 302, 3, np.mean(finite), np.std(finite, ddof=1), *quantiles)
    assert_same_rows(measures.describe_measures(df, ONE_MEASURE), [expected])


def test_snap_to_quantiles_preserves_bin_edge_comparisons(table):
    values = [*map(float, range(-50, 50)), -0.0, math.inf, -math.inf, math.nan]
    df = table([(value,) for value in values], "x double")
    (edges,) = measures.quantile_edges(df, ONE_MEASURE, 8)
    assert len(edges) == 9 and (edges[0], edges[-1]) == (-50, 49)
    for value, (binned,) in as_tuples(
        measures.snap_to_quantiles(df, ONE_MEASURE, 8).select("x", NUMERIC_COL)
    ):
        assert binned == max((edge for edge in edges if value >= edge), default=None)


def test_patterns_stay_distinct_when_concatenated_values_collide(table):
    df = table(
        [(1, "a,", "b", 0), (2, "a", ",b", 1), (3, "a", ",b", 0)],
        "id int, x string, y string, label int",
    )
    features = Features(("x", "y"))
    assert as_tuples(patterns.conflicting_patterns(df, features, "id")) == [
        (2, "a", ",b", 2, 1, 1)
    ]
    assert as_tuples(patterns.estimate_distinct_patterns(df, features, [])) == [(3, 2)]


def test_frequent_patterns_are_exact_at_support_threshold(spark):
    df = spark.range(5000).selectExpr(
        "CASE WHEN id < 50 THEN 'in' WHEN id < 99 THEN 'out' ELSE string(id) END AS x"
    )
    assert as_tuples(patterns.frequent_patterns(df, Features(("x",)), 0.01)) == [
        ("in", 50)
    ]


def test_invalid_row_is_reported_once_with_all_violations(tiny, table):
    allowed_df = table(
        [("color", "a"), ("color", "b"), ("size", "s"), ("size", "c")],
        "feature string, category string",
    )
    valid_df, invalid_df = quality.check_categories(tiny, TINY_FEATURES, allowed_df)
    assert valid_df.columns == tiny.columns
    assert_same_rows(valid_df.select("row_id"), [(1,), (3,), (4,), (8,)])
    expected_violations = [
        (2, ["size"]),
        (5, ["size"]),
        (6, ["color", "size"]),
        (7, ["color"]),
    ]
    assert_same_rows(
        invalid_df.select("row_id", "violations.feature"), expected_violations
    )
