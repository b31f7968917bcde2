"""Streaming ingestion of raw comma-separated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from labelgrove.features import Features
from labelgrove.sources.delimited import (
    LINE_KEY,
    accepted_rows,
    parse_lines,
    rejected_lines,
)
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.versioned import AppendTable
from labelgrove.streaming.repeats import deduplicate_stream
from labelgrove.streaming.runner import RunningStream, start


def ingest_lines(
    lines_df: DataFrame,
    features: Features,
    target_header: str,
    outputs: Outputs,
    interval: str | None = None,
) -> RunningStream:
    """Append valid lines to ``labelled`` and invalid ones to ``quarantine``. The result counts lines by file and status."""
    parsed = parse_lines(
        deduplicate_stream(lines_df, *LINE_KEY), features, target_header
    )
    views = {
        "labelled": accepted_rows,
        "quarantine": rejected_lines,
        "tallies": _count_by_file_and_status,
    }
    tables = {
        name: AppendTable(outputs.spark, outputs.path(name), view(parsed).schema)
        for name, view in views.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, view in views.items():
            tables[name].commit(view(batch_df), batch_id)

    def read_line_counts() -> DataFrame:
        return (
            tables["tallies"]
            .read()
            .groupBy("file_name", "status")
            .agg(F.sum("n").alias("n"))
        )

    return start(parsed, process_batch, outputs, interval, read_line_counts)


def _count_by_file_and_status(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name", "status").agg(count("*").alias("n"))
