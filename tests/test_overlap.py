"""Tests for running Spark actions concurrently."""

import time
from threading import Barrier
from unittest.mock import Mock

import pytest
from rosterloom.plans.overlap import run_concurrently
from tests.helpers import Stopped


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def run_count(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "data")
    try:
        assert run_concurrently(spark, lambda: run_count(2), lambda: run_count(1)) == [
            (2, "data"),
            (1, "data"),
        ]
    finally:
        sc.setLocalProperty("team", None)


def test_exception_propagates_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark, Mock(side_effect=Stopped), lambda: completed.append(time.sleep(0.2))
        )
    assert completed
