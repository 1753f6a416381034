"""Check that every exact analysis matches its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from chatterlens.catalog import ANALYSES
from chatterlens.definitions import list_definitions
from tests.support import (
    LARGE_DATA_CONF,
    STREAM_RESULTS,
    assert_matches_reference_sql,
    collect_sorted_rows,
    settings,
)

SQL_REFERENCE_NAMES = {
    name: name for name in ANALYSES if name in list_definitions()
} | STREAM_RESULTS


@contextmanager
def started(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future[DataFrame]]]:
    """Run the analyses for a class's selected tests concurrently to save time."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    analysis_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(ANALYSES[name], spark, data_dir)
            for name in analysis_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


class TestSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, samples):
        with started(request, spark, str(samples / "sf0.01")) as futures:
            yield futures

    @pytest.mark.parametrize("name", SQL_REFERENCE_NAMES)
    def test_matches_reference_sql(self, results, samples, name):
        assert_matches_reference_sql(
            results[name].result(), str(samples / "sf0.01"), SQL_REFERENCE_NAMES[name]
        )


class TestEdgeCasesWithLargeDataConf:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, odd_data):
        with settings(spark, LARGE_DATA_CONF), started(
            request, spark, odd_data
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", SQL_REFERENCE_NAMES)
    def test_matches_reference_sql(self, results, odd_data, name):
        assert_matches_reference_sql(
            results[name].result(), odd_data, SQL_REFERENCE_NAMES[name]
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_data):
        with started(request, spark, empty_data) as futures:
            yield futures

    @pytest.mark.parametrize("name", ANALYSES)
    def test_handles_empty_input(self, results, empty_data, name):
        if name in SQL_REFERENCE_NAMES:
            assert_matches_reference_sql(
                results[name].result(), empty_data, SQL_REFERENCE_NAMES[name]
            )
        else:
            assert collect_sorted_rows(results[name].result()) == []
