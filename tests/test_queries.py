"""Tests for every query with an exact result, run against sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest
from tests.support.rows import assert_matches_sql
from tracklake.queries import discover_queries, reports, get_sql_statements


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected query. Four run concurrently, since each uses only one core on small data."""
    callspecs = (
        getattr(test, "callspec", None)
        for test in request.session.items
        if test.module is request.module
    )
    query_names = dict.fromkeys(
        spec.params["name"] for spec in callspecs if spec and "name" in spec.params
    )
    # These two queries register the same SQL names, so they must not run concurrently.
    locks = dict.fromkeys(["setup_warehouse", "live_sql_reports"], Lock())

    def run_query(name: str):
        with locks.get(name, nullcontext()):
            return discover_queries()[name](spark, data_dir).checkpoint()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(get_sql_statements()))
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), name, data_dir)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (reports.top_songs_by_popularity, "popularity", True),
        (reports.songs_per_artist, "total_songs", True),
        (reports.album_popularity_distribution, "popularity", True),
        (reports.most_popular_artists, "total_popularity", True),
        (reports.artists_by_total_duration, "total_duration_ms", True),
        (reports.popularity_by_release_year, "release_year", False),
        (reports.songs_added_by_month, "month_added", False),
    ],
)
def test_reports_sort_null_as_greatest_value(
    spark, odd_dir, report, column, descending
):
    values = [row[column] for row in report(spark, odd_dir).collect()]
    assert len(values) > 1
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )
