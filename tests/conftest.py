"""Shared fixtures for the Spark session and test data folders."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakesteward.operators import skew
from lakesteward.session import build_session
from lakesteward.sources.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition in March, the month the logs cover. It must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            f" -Dderby.stream.error.file={folder / 'derby.log'}"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.scratch(spark)


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given rows as tables and returns their folder."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", rows_by_table)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["light keys", "heavy keys"])
def any_skew(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run a test with default skew thresholds, then with low ones that trigger skew handling."""
    if request.param == "heavy keys":
        monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 3)
        monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
