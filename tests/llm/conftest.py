"""Fixture for a sample dataset with enough labels to measure accuracy."""

import os

import pytest


@pytest.fixture(scope="session")
def largest_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
