import os
from pathlib import Path

import pytest

from starcast.models import factor_fitting
from starcast.session import build_session
from tests.awkward import make_edge_case_tables
from tests.planted import make_synthetic_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        # Retry failed tasks once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("starcast tests", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that simulates large tables by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def overlapping_fits(monkeypatch):
    """Treat every matrix as large and record the number of concurrent fits as each one starts."""
    original_fit = factor_fitting.RatingMatrix.fit
    active_fits = []
    concurrency_counts = []

    def fit_with_tracking(matrix, settings):
        active_fits.append(settings)
        concurrency_counts.append(len(active_fits))
        vectors = original_fit(matrix, settings)
        active_fits.remove(settings)
        return vectors

    monkeypatch.setattr(factor_fitting, "CELLS_AT_ONCE", 1)
    monkeypatch.setattr(factor_fitting, "LARGE_CELLS", 1)
    monkeypatch.setattr(factor_fitting.RatingMatrix, "fit", fit_with_tracking)
    return concurrency_counts
