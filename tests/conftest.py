import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.runtime import SHARED_FOLDER_SETTING, build_session, temporary_setting
from tallyhouse.sources.snapshot import Snapshot
from tests.awkward import generate_edge_case_tables
from tests.support import create_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    return create_snapshot(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def table_folders(data_root: Path, awkward: Snapshot) -> dict[str, Path]:
    return {"sample": data_root / "sf0.001", "awkward": Path(awkward.root)}


@pytest.fixture(params=["sample", "awkward"])
def tables_folder(
    request: pytest.FixtureRequest, table_folders: dict[str, Path]
) -> Path:
    """Parametrize a test over the sample and edge-case table directories."""
    return table_folders[request.param]


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_setting(spark, name, value)
        )


@pytest.fixture
def spread_out(setting: Callable[[str, str], None]) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs run as on a cluster."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
