"""Run streaming queries, storing each checkpoint alongside its target table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.files import Location
from lakesteward.sources.merge_table import MergeFunction, MergeTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes available files and stops.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run(
    writer: DataStreamWriter, folder: Location, trigger_config: TriggerConfig
) -> None:
    """Start the query, or resume it from the checkpoint in ``folder``, and await termination."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=(folder / "checkpoint").uri
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for the duration of the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def merge_batches(
    stream_df: DataFrame,
    table: MergeTable,
    trigger_config: TriggerConfig,
    reduce_batch: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFunction,
    scope_fn: Callable[[DataFrame], Sequence[str]] | None = None,
) -> DataFrame:
    """Merge each micro-batch into the table exactly once and return the table's rows."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = reduce_batch(batch_df)
        # Skip caching for the first merge (usually the full backlog): only later merges reread changes.
        with nullcontext() if table.is_new() else cached(changes_df):
            table.merge(changes_df, merge_fn, f"batch-{batch_id}", scope_fn)

    run(stream_df.writeStream.foreachBatch(merge_batch), table.folder, trigger_config)
    return table.read()


def upsert_batches(
    changes_df: DataFrame, table: ChangeLog, trigger_config: TriggerConfig
) -> DataFrame:
    """Idempotently upsert each micro-batch and return the table's rows."""
    run(
        changes_df.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        table.folder,
        trigger_config,
    )
    return table.read()
