"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from tests.support import CLUSTER_PLAN_SETTINGS, get_data_dir, settings
from treeframe import build_session
from treeframe.session import get_shared_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(params=["small-data plans", "cluster plans"])
def any_scale(request, spark):
    """Run a test twice: with the default query plans, and with those used for very large inputs."""
    with settings(
        spark, CLUSTER_PLAN_SETTINGS if request.param == "cluster plans" else {}
    ):
        yield
