"""Start streaming queries and read their stored results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from labelgrove.plans.lineage import cached, temporary_work
from labelgrove.sources.outputs import Outputs


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its latest stored result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    interval: str | None,
    read_result: Callable[[], DataFrame],
) -> RunningStream:
    """Start a query that caches each micro-batch's new or updated rows and passes them to ``process_batch``.

    Temporary tables are released after each batch. ``interval`` is the trigger interval, such as ``'1 minute'``.
    Without one, the query processes all available input and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_work(), cached(batch_df):
            # Spark commits a batch's state only if all its partitions are computed.
            batch_df.count()
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return RunningStream(
        writer.option("checkpointLocation", outputs.path("stream_state")).start(),
        read_result,
    )
