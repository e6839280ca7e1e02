"""Shared fixture: one local Spark session."""

from __future__ import annotations

import pytest

from postwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="postwatch-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
