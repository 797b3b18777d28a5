"""Data directory fixture for tests that need many labelled documents."""

import os

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
