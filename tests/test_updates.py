"""Test that merges produce the same table regardless of batching, ordering, replays or interruptions."""

from unittest.mock import patch

import pytest

from labelgrove import Outputs
from labelgrove.jobs import catalog, updates_sql
from labelgrove.jobs.updates import CategoryCounts, ConfirmedSightings
from tests.helpers import as_tuples, assert_matches_sql, physical_plan


def test_merge_handles_late_duplicate_and_early_arriving_results(
    spark, odd_dir, tmp_path
):
    results_df = catalog.LAB_RESULTS.read(spark, odd_dir)
    sightings_df = catalog.SIGHTINGS.read(spark, odd_dir)
    newer_df = results_df.filter("result_id >= 60")
    older_df = results_df.filter("result_id < 60")

    store = ConfirmedSightings(Outputs(spark, str(tmp_path)))
    store.merge(newer_df, sightings_df.filter("sighting_id < 30"))
    with patch.object(
        store.unmatched, "commit", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        store.merge(older_df, sightings_df)

    store = ConfirmedSightings(Outputs(spark, str(tmp_path)))
    store.merge_waiting(sightings_df)
    store.merge(older_df, sightings_df)
    assert_matches_sql(store.read(), odd_dir, updates_sql.CONFIRMED_SIGHTINGS)
    unmatched_sql = "SELECT DISTINCT * FROM lab_results ANTI JOIN sightings USING (sighting_id) WHERE poisonous IS NOT NULL"
    assert_matches_sql(store.waiting(), odd_dir, unmatched_sql)


def test_file_is_counted_exactly_once_after_failure_between_commits(
    spark, odd_dir, tmp_path
):
    lines_df = catalog.SPECIMEN_LINES.read(spark, odd_dir)
    store = CategoryCounts(Outputs(spark, str(tmp_path)))
    store.merge(lines_df.filter("file_name IN ('d', 'b')"))
    rows_before_failure = sorted(store.read().collect())
    with patch.object(
        store.files, "commit", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        store.merge(lines_df.filter("file_name = 'a'"))

    store = CategoryCounts(Outputs(spark, str(tmp_path)))
    assert sorted(store.read().collect()) == rows_before_failure
    store.merge(lines_df.filter("file_name IN ('b', 'c')"))
    store.merge(lines_df)
    assert_matches_sql(store.read(), odd_dir, updates_sql.DELIVERED_CATEGORY_COUNTS)


def test_single_correction_writes_only_updated_row(spark, odd_dir, tmp_path):
    results_df = catalog.LAB_RESULTS.read(spark, odd_dir)
    sightings_df = catalog.SIGHTINGS.read(spark, odd_dir)
    store = ConfirmedSightings(Outputs(spark, str(tmp_path)))
    store.merge(results_df, sightings_df)
    n_confirmed = store.read().count()
    corrected_id = store.read().first().sighting_id
    later_timestamp = "timestamp_ntz'2030-01-01'"
    store.merge(
        spark.sql(
            f"SELECT -1L, {corrected_id}L, {later_timestamp}, {later_timestamp}, 'u'"
        ).toDF(*results_df.columns),
        sightings_df,
    )

    written_df = spark.read.parquet(str(tmp_path / "confirmed" / "version=1"))
    assert as_tuples(written_df.select("sighting_id", "target")) == [
        (corrected_id, "u")
    ]
    assert (
        store.read().count() == n_confirmed
        and store.read().filter("result_id = -1").count() == 1
    )


def test_batch_file_filter_is_pushed_down_to_scan(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    store = CategoryCounts(Outputs(spark, str(tmp_path)))
    plans = []
    with patch.object(
        store, "_add", lambda lines_df, files: plans.append(physical_plan(lines_df))
    ):
        store.merge(catalog.SPECIMEN_LINES.read(spark, odd_dir), batches=2)
    assert len(plans) == 2
    assert all(
        "GreaterThanOrEqual(file_name" in plan and "LessThanOrEqual(file_name" in plan
        for plan in plans
    )
