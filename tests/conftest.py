"""Shared fixtures: a local session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from tarmac.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("tarmac-tests", cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()
