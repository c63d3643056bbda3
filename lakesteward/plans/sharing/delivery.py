"""Deliver a recipient's tables as Parquet snapshots with a manifest."""

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakesteward.operators.combine import run_concurrently
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.files import Location
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

MANIFEST = "manifest"
COMPLETE_MARKER = "_COMPLETE"


class Outbox:
    """Versioned deliveries for one recipient, each with a directory per table and a manifest.

    Each run writes a new numbered directory, which atomically supersedes the previous delivery once
    its completion marker is written. The current delivery is therefore never partially written and
    never carries over a table that is no longer shared. Superseded directories are made owner-only
    to revoke the recipient's access. They aren't deleted; ``superseded`` lists them for retention
    cleanup.
    """

    def __init__(self, workspace: Workspace, recipient: str):
        self.spark = workspace.spark
        self.folder = workspace.folder(f"deliveries_to_{quote(recipient, safe='')}")

    def current(self) -> Location | None:
        """Return the directory of the latest complete delivery, or None if there isn't one."""
        newest_first = (self.folder / name for name in reversed(self.folder.names()))
        return next(
            (path for path in newest_first if (path / COMPLETE_MARKER).exists()), None
        )

    def superseded(self) -> list[Location]:
        """Return the directories older than the current delivery, including incomplete ones."""
        delivery_dirs = [self.folder / name for name in self.folder.names()]
        current = self.current()
        return delivery_dirs[: delivery_dirs.index(current)] if current else []

    def deliver(
        self, entitlements: DataFrame, loaders: Mapping[str, Callable[[], DataFrame]]
    ) -> DataFrame:
        """Write a new delivery and return its saved manifest.

        ``entitlements`` comes from ``get_recipient_tables``. ``loaders`` maps the full name of each
        table that has data to a function that loads it. Protected tables are never loaded.
        """
        version = max(map(int, self.folder.names()), default=0) + 1
        delivery_dir = self.folder / f"{version:08d}"
        entitlements = materialize(entitlements)
        is_exportable = ~col("is_protected") & col("table_full_name").isin(*loaders)
        table_names = [
            row.table_full_name for row in entitlements.filter(is_exportable).collect()
        ]

        def export_table(name: str) -> tuple[str, int]:
            return (
                name,
                _write_and_read_back(loaders[name](), delivery_dir / name).count(),
            )

        row_counts = create_literal_df(
            self.spark,
            run_concurrently(self.spark, export_table, table_names),
            "table_full_name string, row_count bigint",
        )
        outcome = (
            when(col("is_protected"), "refused")
            .when(is_exportable, "exported")
            .otherwise("no_data")
        )
        entries = entitlements.join(row_counts, "table_full_name", "left").select(
            "table_full_name", outcome.alias("outcome"), "row_count"
        )
        manifest = _write_and_read_back(entries, delivery_dir / MANIFEST)
        (delivery_dir / COMPLETE_MARKER).write_text("")
        for superseded_dir in self.superseded():
            superseded_dir.make_private()
        return manifest


def _write_and_read_back(df: DataFrame, location: Location) -> DataFrame:
    df.write.parquet(location.uri)
    return location.read_parquet(df.schema)
