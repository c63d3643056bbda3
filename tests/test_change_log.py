"""Test that change log upserts are incremental and atomic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakesteward.sources import change_log
from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.files import Location
from tests.support import Stopped, collect_sorted_rows


@pytest.fixture
def table(workspace) -> ChangeLog:
    def get_max_level_per_id(df):
        return df.groupBy("id").agg(F.max("level").alias("level"))

    return ChangeLog(
        workspace.folder("levels"), "id bigint, level bigint", get_max_level_per_id
    )


def make_level_df(spark, level: int, *range_args: int):
    return spark.range(*range_args).withColumn("level", lit(level))


def test_upsert_writes_only_batch_rows(spark, table):
    table.upsert(make_level_df(spark, 0, 1_000_000))
    files_before = set(table.read().inputFiles())
    table.upsert(make_level_df(spark, 1, 0, 1_000_000, 10_000))
    files_after = set(table.read().inputFiles())
    assert files_before < files_after
    assert spark.read.parquet(*(files_after - files_before)).count() == 100
    assert collect_sorted_rows(table.read().groupBy("level").count()) == [
        (0, 999_900),
        (1, 100),
    ]


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, table, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_SEGMENTS", 3)
    table.upsert(make_level_df(spark, 0, 50_000))
    large_segment_files = set(table.read().inputFiles())
    for level in range(1, 7):
        table.upsert(make_level_df(spark, level, level, 8))
    files = set(table.read().inputFiles())
    assert (
        large_segment_files < files
        and len({path.rpartition("/")[0] for path in files}) <= 3
    )
    assert collect_sorted_rows(table.read().filter("level > 0")) == [
        (n, min(n, 6)) for n in range(1, 8)
    ]


def test_upsert_is_atomic_and_idempotent(spark, table, monkeypatch):
    def fail_write(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "write_text", fail_write)
        table.upsert(make_level_df(spark, 9, 2))
    assert collect_sorted_rows(table.read()) == []
    for _ in range(2):
        table.upsert(make_level_df(spark, 1, 2))
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
