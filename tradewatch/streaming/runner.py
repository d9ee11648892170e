"""Run streaming queries and log their progress."""

import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PROGRESS_LOG_INTERVAL_SECONDS = 5

log = logging.getLogger(__name__)


def _log_progress(query: StreamingQuery, last_batch_id: int) -> int:
    """Log the non-empty micro-batches after `last_batch_id` and return the last logged batch ID."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            metrics = {"input_rows": progress.numInputRows}
            for observed in progress.observedMetrics.values():
                metrics |= observed.asDict()
            log.info(
                "Batch %d into %s: %s",
                progress.batchId,
                progress.sink.description,
                metrics,
            )
            last_batch_id = progress.batchId
    return last_batch_id


def _run_queries_concurrently(
    writers: Sequence[DataStreamWriter], **trigger_options
) -> None:
    with ExitStack() as stack:
        last_batch_by_query = {}
        for writer in writers:
            query = writer.trigger(**trigger_options).start()
            stack.callback(query.stop)
            last_batch_by_query[query] = -1
        should_stop = not last_batch_by_query
        while not should_stop:
            should_stop = any(
                query.awaitTermination(_PROGRESS_LOG_INTERVAL_SECONDS)
                for query in last_batch_by_query
            )
            if log.isEnabledFor(logging.INFO):
                last_batch_by_query = {
                    query: _log_progress(query, batch_id)
                    for query, batch_id in last_batch_by_query.items()
                }


def run(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run the queries sequentially over all currently available input, then return.

    If `every` is set, such as "10 seconds", the queries instead run concurrently with that trigger
    interval until one of them stops or fails, which stops the others.
    """
    if every:
        _run_queries_concurrently(writers, processingTime=every)
        return
    for writer in writers:
        _run_queries_concurrently([writer], availableNow=True)
