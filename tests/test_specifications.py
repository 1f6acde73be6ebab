"""Check each named query against its reference SQL on the sample feed, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgetide.plans.catalog import QUERIES, get_reference_sql
from tests.feeds import write_feed
from tests.support import query_duckdb, assert_same_rows

QUERIES_WITH_SPEC = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def feeds(sample_feed, awkward_feed, tmp_path_factory):
    return {
        "sample": sample_feed,
        "awkward": awkward_feed,
        "empty": write_feed(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, feeds):
    """Run the selected test cases concurrently, since a query on small tables mostly uses a single core."""

    def run_query(feed, name):
        return [
            row.asDict()
            for row in QUERIES[name](spark.newSession(), feeds[feed]).collect()
        ]

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["feed"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feed", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_query_matches_reference_sql(results, feeds, feed, name):
    assert_same_rows(
        results[feed, name].result(), query_duckdb(feeds[feed], get_reference_sql(name))
    )


@pytest.mark.parametrize("feed", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_has_no_nulls_or_nans_and_is_empty_only_for_empty_input(
    results, feed, name
):
    rows = results[feed, name].result()
    assert bool(rows) == (feed == "awkward")
    assert all(
        value is not None and value == value for row in rows for value in row.values()
    )
