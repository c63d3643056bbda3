"""Upserts are applied exactly once, regardless of where they are interrupted."""

from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakesteward.sources import merge_table
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.files import Location
from lakesteward.sources.merge_table import MergeTable, upsert_by
from tests.support import Stopped, collect_sorted_rows

SCHEMA = "id bigint, total bigint"


def merge_totals(stored, changes):
    return stored.unionByName(changes).groupBy("id").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, workspace) -> MergeTable:
    totals = MergeTable(workspace.folder("totals"), SCHEMA, expr("id div 10"))
    assert totals.read().count() == 0
    totals.merge(
        create_literal_df(spark, [(1, 1), (2, 1), (15, 1)], SCHEMA), merge_totals
    )
    return totals


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = {path for path in table.read().inputFiles() if "part=1" in path}
    table.merge(create_literal_df(spark, [(2, 7), (-35, 7)], SCHEMA), upsert_by("id"))
    assert collect_sorted_rows(table.read()) == [(-35, 7), (1, 1), (2, 7), (15, 1)]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_id_range_partition_size_is_independent_of_initial_load_size(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(merge_table, "ROWS_PER_RANGE", 10)
    for rows in ([(row_id, 1) for row_id in range(400)], [(399, 1), (4000, 1)]):
        batch_df = create_literal_df(spark, rows, SCHEMA)
        table = MergeTable.by_id_range(
            workspace.folder("totals"), SCHEMA, "id", batch_df
        )
        table.merge(batch_df, merge_totals)
    assert len(table.partitions()) == 41
    assert collect_sorted_rows(table.read(["39"])) == [
        (n, 1 + (n == 399)) for n in range(390, 400)
    ]


def test_merge_can_delete_all_rows_in_a_partition(spark, table):
    deletes_df = create_literal_df(spark, [(15, 0)], SCHEMA)
    table.merge(
        deletes_df, lambda stored, changes: stored.join(changes, "id", "left_anti")
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("stop_at", range(4))
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, table, monkeypatch, stop_at
):
    """Interrupt each of the four writes: staging, commit record, table overwrite and marker."""
    changes = create_literal_df(spark, [(1, 10), (15, 10), (25, 10)], SCHEMA)
    original_write = MergeTable._write
    original_write_text = Location.write_text
    step_counter = count()

    def write_rows_with_failure(self, df, *args, **kwargs):
        if next(step_counter) == stop_at:
            original_write(self, df.filter("id = 1"), *args, **kwargs)
            raise Stopped
        original_write(self, df, *args, **kwargs)

    def write_text_with_failure(self, text):
        if next(step_counter) == stop_at:
            if text:
                original_write_text(self, text[:5])
            raise Stopped
        original_write_text(self, text)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(MergeTable, "_write", write_rows_with_failure)
        patch.setattr(Location, "write_text", write_text_with_failure)
        table.merge(changes, merge_totals, "second")

    assert sum(total for _, total in collect_sorted_rows(table.read())) in (3, 33)
    for _ in range(2):
        table.merge(changes, merge_totals, "second")
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 1), (15, 11), (25, 10)]
