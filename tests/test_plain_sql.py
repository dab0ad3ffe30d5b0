"""Tests that every query with a SQL equivalent matches it in DuckDB, and that every query handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tests.support import assert_matches_sql
from tickmart.cli import discover_queries

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name.lower(): sql
    for package in ("ingest", "marts", "plans", "quality", "analytics", "streaming")
    for name, sql in vars(import_module(f"tickmart.{package}.plain_sql")).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def folders(sample_dir, rough_dir, empty_dir):
    return {"sample": sample_dir, "rough": rough_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Precompute the selected test cases concurrently, since queries this small leave most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), folders[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("dataset", ["sample", "rough", "empty"])
def test_query_matches_reference_sql(results, folders, name, dataset):
    assert_matches_sql(
        results[name, dataset].result(), folders[dataset], SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, dataset
):
    assert results[name, dataset].result().num_rows == 0
