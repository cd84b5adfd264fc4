"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small test inputs still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
