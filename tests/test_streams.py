"""Test that streaming jobs match batch results with incremental input and a restart between write and commit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from labelgrove import Features, Outputs
from labelgrove.jobs import catalog_sql, ingestion_sql, streams, streams_sql
from labelgrove.jobs.catalog import (
    FEATURES,
    FUNGI,
    SIGHTINGS,
    SPECIMENS,
    CATEGORICAL_COLUMNS,
)
from labelgrove.operators.scoring import PREDICTION_COLUMNS, predict_with_both
from labelgrove.plans import limits
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import shared_folder
from labelgrove.streaming.learning import train_incrementally
from labelgrove.streaming.repeats import deduplicate_stream
from labelgrove.streaming.runner import start
from tests import brute_force as direct
from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_same_rows, sql_frame


class StreamHarness:
    """Manage a streaming job's input and output directories, appending to the incremental tables in chunks."""

    def __init__(self, base_dir: Path, pieces: int = 2):
        self.tables = odd_tables.make_tables()
        self.pieces = pieces
        self.data = base_dir / "data"
        self.output = base_dir / "output"
        static_tables = {
            name: rows
            for name, rows in self.tables.items()
            if name not in odd_tables.INCREMENTAL_TABLES
        }
        odd_tables.write_tables(self.data, static_tables)

    def deliver(self, chunk_id: int) -> None:
        for name in odd_tables.INCREMENTAL_TABLES:
            rows = self.tables[name][chunk_id :: self.pieces]
            odd_tables.write_table(
                self.data / f"{name}.parquet" / f"{chunk_id}.parquet", name, rows
            )

    def run(self, spark, job):
        return job(spark, str(self.data), str(self.output))

    def forget_last_batch(self) -> None:
        """Delete the last commit log entry to simulate a crash after a batch is written but before it is committed."""
        last_commit = max((self.output / "stream_state" / "commits").glob("[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


FINAL_RESULT_SQL = {
    streams.stream_ingest_files: streams_sql.LINE_STATUS_COUNTS,
    streams.stream_classify_sightings: streams_sql.CLASSIFIED_SIGHTINGS,
    streams.stream_feature_profile: streams_sql.SIGHTING_PROFILE,
    streams.stream_daily_risk: streams_sql.DAILY_RISK,
    streams.stream_confusion_matrix: streams_sql.LABORATORY_CONFUSION,
    streams.stream_best_split: streams_sql.BEST_RULE_PER_REGION,
}
_LINES_SQL = f"SELECT file_name, line_no FROM ({ingestion_sql.INGEST_SPECIMEN_FILES})"
SIDE_OUTPUT_SQL = {
    streams.stream_ingest_files: {
        "labelled": f"{_LINES_SQL} WHERE status = 'ok'",
        "quarantine": f"{_LINES_SQL} WHERE status IN ('field_count', 'no_target')",
    },
    streams.stream_daily_risk: {
        "undated": "SELECT DISTINCT sighting_id, site_id FROM sightings WHERE observed_at IS NULL",
    },
}


@pytest.mark.parametrize("job", FINAL_RESULT_SQL, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    harness = StreamHarness(tmp_path)
    for chunk_id in range(harness.pieces):
        harness.deliver(chunk_id)
        harness.run(spark, job)
    harness.forget_last_batch()
    assert_matches_sql(
        harness.run(spark, job), str(harness.data), FINAL_RESULT_SQL[job]
    )
    for name, sql in SIDE_OUTPUT_SQL.get(job, {}).items():
        output_df = spark.read.parquet(str(harness.output / name))
        assert_matches_sql(
            output_df.select(output_df.columns[:2]), str(harness.data), sql
        )


def test_stream_starts_with_empty_source_dir(spark, tmp_path):
    (tmp_path / "sightings.parquet").mkdir()
    assert streams.stream_feature_profile(spark, str(tmp_path)).isEmpty()


def test_models_too_large_to_inline_are_joined_to_stream(spark, tmp_path, configure):
    configure({limits.INLINE_ROWS: 2})
    tables = odd_tables.make_tables()
    tables["saved_trees"] = [
        node for node in tables["saved_trees"] if len(node[1]) <= 3
    ]
    data_path = odd_tables.write_tables(tmp_path, tables)
    assert_matches_sql(
        streams.stream_classify_sightings(spark, data_path),
        data_path,
        streams_sql.CLASSIFIED_SIGHTINGS,
    )


def test_large_models_can_score_stream_directly(spark, tmp_path, configure):
    configure({limits.INLINE_ROWS: 2})
    tables = odd_tables.make_tables()
    tables["saved_trees"] = [
        node for node in tables["saved_trees"] if len(node[1]) <= 3
    ]
    data_path = odd_tables.write_tables(tmp_path, tables)
    batches = []
    scored_df = predict_with_both(
        SIGHTINGS.read_stream(spark, data_path),
        *streams._load_latest_models(spark, data_path),
        FEATURES,
    )
    deduped_df = deduplicate_stream(
        scored_df.select("sighting_id", *PREDICTION_COLUMNS), "sighting_id"
    )
    stream = start(
        deduped_df,
        lambda batch, _: batches.append(batch.toArrow()),
        Outputs(spark, data_path),
        None,
        batches.pop,
    )
    assert_matches_sql(stream.finish(), data_path, streams_sql.CLASSIFIED_SIGHTINGS)


def test_training_resumes_from_stored_weights_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    harness, models = StreamHarness(tmp_path), []
    for chunk_id in range(harness.pieces):
        harness.deliver(chunk_id)
        models.append(harness.run(spark, streams.stream_logistic_update).collect())
    harness.forget_last_batch()
    assert_same_rows(harness.run(spark, streams.stream_logistic_update), models[-1])

    labelled_pdf = sql_frame(str(harness.data), catalog_sql.LABELLED)
    first_weights, second_weights = (
        {row[:2]: row.weight for row in model} for model in models
    )
    assert (
        first_weights.keys()
        < second_weights.keys()
        == set(direct.model_terms(labelled_pdf, CATEGORICAL_COLUMNS))
    )
    assert direct.objective(labelled_pdf, second_weights) < direct.objective(
        labelled_pdf, first_weights
    )


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path):
    harness = StreamHarness(tmp_path, pieces=5)
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    for chunk_id in range(harness.pieces):
        harness.deliver(chunk_id)
    files_before = set(scratch_dir.rglob("part-*"))
    labelled_df = FUNGI.labelled(
        SPECIMENS.read_stream(spark, str(harness.data), files_per_batch=1)
    )
    train_incrementally(
        labelled_df,
        "specimen_id",
        Features(CATEGORICAL_COLUMNS[:2]),
        Outputs(spark, str(harness.output)),
    ).finish()
    assert (harness.output / "weights" / "version=4").exists() and set(
        scratch_dir.rglob("part-*")
    ) <= files_before


@pytest.mark.parametrize(
    ("job", "source", "changes", "most"),
    [
        (streams.stream_best_split, "specimens", "tests", len(CATEGORICAL_COLUMNS)),
        (streams.stream_confusion_matrix, "sightings", "outcomes", 1),
    ],
    ids=["best_split", "confusion_matrix"],
)
def test_single_row_batch_writes_only_its_changes(
    spark, tmp_path, job, source, changes, most
):
    harness = StreamHarness(tmp_path, pieces=1)
    harness.deliver(0)
    harness.run(spark, job)
    row = next(row for row in harness.tables[source] if row[-1] is not None)
    odd_tables.write_table(
        harness.data / f"{source}.parquet" / "more.parquet", source, [(-7, *row[1:])]
    )
    assert_matches_sql(
        harness.run(spark, job), str(harness.data), FINAL_RESULT_SQL[job]
    )
    assert (
        spark.read.parquet(str(harness.output / changes / "version=1")).count() == most
    )


def test_large_lookup_join_spreads_skewed_stream_across_partitions(
    spark, tmp_path, as_if_huge
):
    def record_partition_sizes(batch, _):
        partition_sizes.extend(
            row["count"]
            for row in batch.groupBy(spark_partition_id()).count().collect()
        )

    partition_sizes = []
    spark.range(4000).selectExpr(
        "id", "IF(id % 10 = 0, id % 100, 7) AS key"
    ).write.parquet(str(tmp_path / "feed"))
    stream_df = spark.readStream.schema("id bigint, key bigint").parquet(
        str(tmp_path / "feed")
    )
    joined_df = lookup_join(
        stream_df, spark.range(100).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    start(
        joined_df,
        record_partition_sizes,
        Outputs(spark, str(tmp_path)),
        None,
        lambda: None,
    ).finish()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000
