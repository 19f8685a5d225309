from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from drawledger.session import build_session
from tests.rough_data import write_dirty_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        "local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Use a time zone with daylight saving to verify that local sale times are unaffected.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample warehouses."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(data_folder: Path) -> str:
    """Return the path to a sample warehouse large enough for estimation and model training."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def rough_warehouse(data_folder: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest sample warehouse and inject many malformed and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_warehouse(data_folder / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")
