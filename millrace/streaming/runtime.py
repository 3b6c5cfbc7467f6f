"""Start, await and stop streaming queries with exactly-once output.

``progress`` is the checkpoint location and ``every`` is the processing-time trigger interval.
Without an interval, a query uses the ``availableNow`` trigger.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sources.versioned import IdempotencyKey, KeyedTable
from millrace.sources.workspace import scratch_scope


class StreamGroup(ExitStack):
    """Context manager that stops a group of concurrent queries on exit, including on error."""

    def __init__(self) -> None:
        super().__init__()
        self.queries: list[StreamingQuery] = []

    def add(self, query: StreamingQuery) -> None:
        """Register a started query to be stopped on exit."""
        self.queries.append(query)
        self.callback(query.stop)

    def catch_up(self) -> None:
        """Wait until all available messages have been processed, leaving the queries running."""
        # Call twice: the first call may return based on a source poll that started before it.
        for query in self.queries * 2:
            query.processAllAvailable()

    def check(self) -> None:
        """Raise the exception of any query that has failed."""
        for query in self.queries:
            if error := query.exception():
                raise error

    def await_first_batches(self) -> None:
        """Wait until every query has reported progress or terminated."""
        for query in self.queries:
            while query.lastProgress is None and not query.awaitTermination(1):
                self.check()

    def wait(self) -> None:
        """Wait until all queries have terminated; raise as soon as any of them fails."""
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def await_termination(query: StreamingQuery) -> None:
    """Wait until the query terminates, and stop it if the wait is interrupted."""
    with StreamGroup() as group:
        group.add(query)
        group.wait()


def append_to_folder(
    df: DataFrame,
    folder: str,
    progress: str,
    every: str | None,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a folder. The file sink's metadata log hides uncommitted files."""
    writer = df.writeStream.format(file_format).option("path", folder)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start_query(writer, progress, every)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, IdempotencyKey], None],
    progress: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch with an idempotency key that is stable across retries."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(batch_df, IdempotencyKey(query_id or progress, batch_id))

    return _start_query(df.writeStream.foreachBatch(process_batch), progress, every)


def upsert_aggregates(
    df: DataFrame, table: KeyedTable, progress: str, every: str | None
) -> StreamingQuery:
    """Aggregate each micro-batch with ``table.combine`` and upsert the result.

    The table is the only state, so late rows are always included and no state has to expire.
    """
    return for_each_batch(
        df,
        lambda batch_df, idempotency_key: table.add(
            table.combine(batch_df), idempotency_key
        ),
        progress,
        every,
    )


def _start_query(
    writer: DataStreamWriter, progress: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()
