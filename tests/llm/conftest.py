"""Hypothesis settings and data fixtures for the corpus operator tests."""

import os

import pytest
from hypothesis import HealthCheck, settings

# Property tests compete with a Spark session for resources, so suppress the too_slow health check.
settings.register_profile("beside_spark", suppress_health_check=[HealthCheck.too_slow])
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
