import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelgrove.errors import InputError
from labelgrove.operators import splits
from tests.helpers import as_tuples, assert_same_rows, physical_plan


def make_binary_label_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id", f"int(id >= {n_negative}) AS label"
    )


def sort_by_label_and_hash(df, seed=42):
    return sorted(
        as_tuples(df),
        key=lambda row: (row[1], hashlib.md5(f"{seed}:{row[0]}".encode()).hexdigest()),
    )


@settings(database=None)
@given(st.lists(st.integers(0, 10**15), max_size=5), st.fractions(0, 1))
def test_quotas_sum_to_total_and_are_within_one_of_proportional_share(sizes, fraction):
    quotas = splits.apportion(dict(enumerate(sizes)), fraction)
    total = math.ceil(sum(sizes) * fraction)
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[label] - Fraction(total * size, sum(sizes) or 1)) < 1
        for label, size in enumerate(sizes)
    )


@pytest.mark.parametrize(
    ("classes", "train", "validation", "test"),
    [
        ((4208, 3916), (5686, 2740), (1219, 588), (1219, 588)),
        ((50, 50), (70, 35), (15, 8), (15, 7)),
        ((0, 1), (0, 0), (0, 0), (1, 1)),
    ],
)
def test_split_sizes_are_exact(spark, classes, train, validation, test):
    sizes = splits.split_sizes(
        splits.stratified_split(make_binary_label_df(spark, *classes), "id")
    ).drop("positive_share")
    assert_same_rows(
        sizes, [("train", *train), ("validation", *validation), ("test", *test)]
    )


def test_splits_follow_hash_order_with_custom_seed_fractions_and_string_ids(
    spark, either_size
):
    df = (
        spark.range(9000)
        .selectExpr("concat('row-', id) AS id", "string(id % 3) AS label")
        .repartition(7)
    )
    actual = sort_by_label_and_hash(
        splits.stratified_split(df, "id", 7, Fraction(1, 10), Fraction(3, 10)), seed=7
    )
    assert [split for *_, split in actual] == 3 * (
        ["test"] * 300 + ["validation"] * 900 + ["train"] * 1800
    )


def test_stratified_split_plan_has_no_shuffle(spark):
    assert "Exchange" not in physical_plan(
        splits.stratified_split(make_binary_label_df(spark, 60, 40), "id")
    )


def test_stratified_split_rejects_null_and_duplicate_ids(spark, as_if_huge):
    with pytest.raises(InputError, match="needs an id"):
        splits.stratified_split(
            spark.range(9).selectExpr("nullif(id, 3) AS id", "0 AS label"), "id"
        )
    with pytest.raises(InputError, match="unique"):
        splits.stratified_split(
            spark.range(9).selectExpr("1 AS id", "0 AS label"), "id"
        )


def test_select_split_rejects_unknown_name(tiny):
    with pytest.raises(ValueError, match="unknown split"):
        splits.select_split(tiny, "dev")


def test_folds_are_assigned_round_robin_across_labels(spark):
    actual = sort_by_label_and_hash(
        splits.stratified_folds(
            make_binary_label_df(spark, 503, 98).repartition(5), "id", folds=4
        )
    )
    assert [fold for *_, fold in actual] == [index % 4 for index in range(601)]


def test_hash_split_assignments_are_stable_when_rows_are_added(spark):
    before, after = (
        as_tuples(splits.hash_split(make_binary_label_df(spark, 1000, size), "id"))
        for size in (1000, 19000)
    )
    assert set(before) < set(after)
    sizes = Counter(split for *_, split in after)
    assert sizes == pytest.approx(
        {"train": 14000, "validation": 3000, "test": 3000}, abs=200
    )
