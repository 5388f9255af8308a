"""Shared fixtures for the Spark session and sample data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from equity_engine.session import session_builder
from tests.odd_rows import write_with_edge_case_rows

# Without its native library, Hadoop starts a process for each checksum file and rename on a local disk.
FAST_LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session, deliberately in a time zone with a fractional-hour UTC offset."""
    builder = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=FAST_LOCAL_FS_CONFIG)
    )
    # Start outside the repository so that, as on a cluster, Python workers cannot import this package.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of the smallest sample tables with edge-case rows added."""
    target_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(_get_sample_data_dir("sf0.001"), target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of sample tables large enough to train a model on."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the paths the test has added to the shared directory so far."""
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(shared_dir.iterdir())
    return lambda: sorted(set(shared_dir.iterdir()) - initial_paths)
