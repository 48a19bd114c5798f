"""Shared pytest fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from permitloom import settings
from permitloom.session import session_builder
from permitloom.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import LARGE_INPUT_CONF, add_rows, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("permitloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(settings.CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    """Return the directory of a realistic dataset with 8,000 permits."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the directory of a realistic dataset with 80,000 permits."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with edge-case values, ties, duplicates and hot keys."""
    return add_rows(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return add_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so that every input counts as large and a few rows make a hot key."""
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request, spark):
    """Run a test once with the small-input plans and once with the large-input plans."""
    small_input_conf = {settings.SMALL_INPUT_BYTES: str(2**80)}
    with configured(
        spark, LARGE_INPUT_CONF if request.param == "large" else small_input_conf
    ):
        yield
