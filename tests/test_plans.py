import gc
import weakref
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, expr, spark_partition_id

from labelgrove.errors import LabelgroveError, TooLargeError
from labelgrove.functions.sql import array_sql, string_literal_sql
from labelgrove.plans import limits, lineage
from labelgrove.plans.concurrency import run_concurrently
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import shared_folder, stage
from labelgrove.plans.ranks import with_running_totals
from labelgrove.plans.workers import gc_freeze_imports
from tests.helpers import assert_same_rows, physical_plan
from tests.odd_tables import EDGE_CASE_TEXTS


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1),
    st.lists(st.floats(allow_nan=False)),
)
def test_sql_literals_round_trip(table, texts, numbers):
    literals = [
        string_literal_sql("".join(texts)),
        array_sql(texts, "string"),
        array_sql(numbers, "double"),
    ]
    assert tuple(table([(0,)], "id int").selectExpr(*literals).first()) == (
        "".join(texts),
        texts,
        numbers,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_null_and_hot_keys(table, either_size, how):
    keys = [1] * 30 + [9] * 20 + [None, None, 2, 3, 4]
    names = {1: "hot", None: "null", 2: "two", 5: "unused"}
    df = table([(key,) for key in keys], "key int")
    joined_df = lookup_join(
        df, table(names.items(), "key int, name string"), ["key"], how
    )
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    assert_same_rows(joined_df, expected[how])


def test_large_lookup_join_does_not_shuffle_hot_key(spark, as_if_huge):
    df = spark.range(4000, numPartitions=8).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(
        df, spark.range(4000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(count("value").alias("n")).collect()
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert (
        sum(row.n for row in partition_sizes) == 4000
        and max(row.n for row in partition_sizes) < 1000
    )


@pytest.mark.parametrize("bucketed", [False, True])
def test_running_totals_match_cumulative_sum(table, either_size, bucketed):
    rows = [
        (group, key, key % 7 - 2)
        for group, size in (("big", 300), (None, 9), ("one", 1))
        for key in range(size)
    ]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)[::-1]
        sums = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*group_row, running_total, sums[-1])
            for group_row, running_total in zip(group_rows, sums)
        ]
    bucket = expr("-(key div 40)") if bucketed else None
    assert_same_rows(
        with_running_totals(
            table(rows, "g string, key int, x int"), ["x"], ["-key"], ["g"], bucket
        ),
        expected,
    )


def test_collect_if_small_respects_row_and_byte_limits(spark, configure):
    configure({limits.INLINE_ROWS: 10})
    assert len(limits.collect_if_small(spark.range(10))) == 10
    assert limits.collect_if_small(spark.range(11)) is None
    assert (
        limits.collect_if_small(spark.range(1).selectExpr("repeat('x', 20000) AS text"))
        is None
    )
    configure({limits.BROADCAST_BYTES: 100})
    assert limits.collect_if_small(spark.range(10)) is None


def test_distinct_key_limit_error_includes_config_key(spark, configure):
    configure({limits.DISTINCT_KEYS: 3})
    with pytest.raises(TooLargeError, match="maxDistinctKeys"):
        limits.distinct_keys(spark.range(4), "id")


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LabelgroveError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_temporary_work_deletes_intermediate_files_but_keeps_result(spark):
    def list_part_files():
        return set(Path(urlparse(lineage.shared_folder(spark)).path).rglob("part-*"))

    files_before = list_part_files()
    with lineage.temporary_work():
        with lineage.temporary_work():
            result = lineage.stage_result(
                lineage.materialize(lineage.stage(spark.range(5, numPartitions=1)))
            )
        assert len(list_part_files() - files_before) == 1 and result.count() == 5
    assert list_part_files() <= files_before


def test_gc_freeze_imports_skips_modules_but_still_collects_new_garbage(spark):
    def check_worker_gc(_):
        gc_freeze_imports()

        def cycle():
            pass

        cycle.itself, cycle_ref = cycle, weakref.ref(cycle)
        del cycle
        gc.collect()
        return len(gc.get_objects()) < gc.get_freeze_count() / 2, cycle_ref() is None

    assert spark.sparkContext.parallelize([0], 1).map(check_worker_gc).collect() == [
        (True, True)
    ]
