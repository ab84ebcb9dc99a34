"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.sources import files
from eventlens.sources.sinks import StagedWrite, Table
from eventlens.streaming.state import small_state_conf

REFRESH_INTERVAL = "5 minutes"


def checkpoint_path(root: str, name: str) -> str:
    """Return the checkpoint location for the named query."""
    return files.join(root, "_checkpoints", name)


def start(writer: DataStreamWriter, root: str, name: str, once: bool) -> StreamingQuery:
    """Start a query on a five-minute trigger or, with `once`, process available files and stop."""
    trigger = {"availableNow": True} if once else {"processingTime": REFRESH_INTERVAL}
    checkpoint = checkpoint_path(root, name)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def force_batch_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already stored, so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()


def overwrite_report(report: DataFrame, root: str, name: str) -> None:
    """Overwrite `<root>/<name>` only after the new report has been fully computed."""
    StagedWrite(Table(report.sparkSession, root, name, report.schema), report).commit()


def start_report_stream(
    totals: DataFrame,
    root: str,
    name: str,
    once: bool,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that overwrites `<root>/<name>` with `finalize(totals)` after each micro-batch.

    The size of `totals` must be bounded by the time range, not the event volume. Spark's state
    store aggregates exactly once, replaying a batch is idempotent, and a failed batch leaves the
    previous report intact.
    """
    writer = totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: overwrite_report(finalize(batch_df), root, name)
    )
    with small_state_conf(totals.sparkSession):
        return start(writer, root, name, once)
