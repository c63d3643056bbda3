"""Tests for workspaces, lake tables, table spec validation and shared scratch storage."""

import os
from pathlib import Path

import pytest

from lakesteward.sources import lake, scratch, specs
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.specs import Field, TableSpec
from lakesteward.sources.workspace import Workspace
from tests.support import collect_sorted_rows

NOTES_SPEC = TableSpec(
    "notes",
    "It's a table of notes",
    (
        Field("id", "int", "Identifies the note"),
        Field("state", "string", "状態", max_length=3, default="new"),
        Field("text", "string", "Anything", required=False),
    ),
)


def test_save_overwrites_table_and_comments(spark, workspace):
    workspace.save("numbers", spark.range(5), "First")
    saved_df = workspace.save(
        "numbers", spark.range(2), "It's second", {"id": "A number"}
    )
    assert collect_sorted_rows(saved_df) == [(0,), (1,)]
    assert workspace.comment("numbers") == "It's second"
    assert saved_df.schema["id"].metadata["comment"] == "A number"


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    folder = tmp_path / "my tables"
    workspace = Workspace(spark, "nearby", os.path.relpath(folder))
    assert workspace.save("numbers", spark.range(3)).count() == 3
    assert spark.read.parquet(str(folder / "numbers")).count() == 3


@pytest.mark.parametrize("name", ["", ".", "..", "../other"])
def test_workspace_rejects_empty_and_path_traversal_table_names(workspace, name):
    with pytest.raises(ValueError, match="Not a table name"):
        workspace.folder(name)


@pytest.mark.parametrize("data_format", ["parquet", "orc", "json", "delta", "iceberg"])
def test_publish_overwrites_table_and_files_survive_drop(spark, workspace, data_format):
    rows = [(1, "工場", ""), (1, "工場", ""), (2, " a ", None)]
    for batch in ([(9, "old", "gone")], rows):
        source_df = create_literal_df(spark, batch, "id int, state string, text string")
        published_df = lake.publish_table(workspace, NOTES_SPEC, source_df, data_format)
    assert collect_sorted_rows(published_df) == rows
    assert workspace.comment("notes") == NOTES_SPEC.comment
    assert published_df.schema["state"].metadata["comment"] == "状態"

    spark.sql(f"DROP TABLE {workspace.qualified('notes')}")
    table_uri = workspace.folder("notes").uri
    resolved_format = lake.resolve_format(spark, data_format)
    assert (
        collect_sorted_rows(
            lake.register_external_table(workspace, "again", table_uri, resolved_format)
        )
        == rows
    )


def test_register_external_table_does_not_drop_managed_table(
    spark, workspace, tmp_path
):
    spark.range(3).write.saveAsTable(workspace.qualified("kept"))
    with pytest.raises(ValueError, match="isn't an external table"):
        lake.register_external_table(workspace, "kept", str(tmp_path))
    assert workspace.table("kept").count() == 3


def test_every_row_is_valid_or_rejected_with_reasons(spark):
    rows = [("1", "\U0001f3ed" * 3), ("2", "new "), ("x", None), (None, "")]
    source_df = create_literal_df(spark, rows, "id string, state string")
    assert collect_sorted_rows(specs.select_valid_rows(source_df, NOTES_SPEC)) == [
        (1, "\U0001f3ed" * 3, None)
    ]
    assert collect_sorted_rows(
        specs.rejected_rows(source_df, NOTES_SPEC), "id", "problems"
    ) == [
        ("2", {"state": specs.TOO_LONG}),
        ("x", {"id": specs.WRONG_TYPE, "state": specs.MISSING_VALUE}),
        (None, {"id": specs.MISSING_VALUE}),
    ]


def test_missing_column_is_filled_with_default(spark):
    assert collect_sorted_rows(specs.select_valid_rows(spark.range(1), NOTES_SPEC)) == [
        (0, "new", None)
    ]


def test_quarantine_overwrites_only_the_current_load_partition(spark, workspace):
    folder = workspace.folder("rejects")
    for load_id in ("monday", "a/b", "a/b"):
        specs.quarantine_invalid_rows(
            create_literal_df(spark, [("x",), ("1",)], "id string"),
            NOTES_SPEC,
            folder,
            load_id,
        )
    assert collect_sorted_rows(spark.read.parquet(folder.uri), "load", "id") == [
        ("a/b", "x"),
        ("monday", "x"),
    ]


def test_scratch_uses_shared_folder_and_cleanup_preserves_other_data(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    scratch_workspace = Workspace.scratch(spark)
    named_workspace = Workspace(spark, "kept", str(shared_dir / "kept"))
    for workspace in (scratch_workspace, named_workspace):
        workspace.save("numbers", spark.range(3))
    assert all(
        str(shared_dir) in uri
        for uri in scratch.materialize(spark.range(3)).inputFiles()
    )

    scratch.cleanup_scratch(spark)
    assert [path.name for path in shared_dir.iterdir() if any(path.iterdir())] == [
        "kept"
    ]
    assert not spark.catalog.databaseExists(scratch_workspace.schema)
    assert named_workspace.table("numbers").count() == 3


def test_shared_folder_must_be_configured_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_shared_folder(spark)
