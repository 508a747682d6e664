"""Check that every query expressible in SQL exactly matches its reference SQL result."""

from __future__ import annotations

import importlib
from importlib.util import find_spec

import pytest

from stratalake.cli import discover_queries
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.comparison import assert_same_table, run_sql
from tests.concurrency import submit_selected_cases

QUERIES = discover_queries()


def expected_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``expected_sql`` module, if any."""
    module = f"{QUERIES[query_name].__module__.rpartition('.')[0]}.expected_sql"
    return find_spec(module) and getattr(
        importlib.import_module(module), query_name.upper(), None
    )


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(seed=1).tables()
    )
    return {"given": str(data_root / "sf0.001"), "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    yield from submit_selected_cases(request, run_query, "name", "tables")


@pytest.mark.parametrize("tables", ["given", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if expected_sql(name)])
def test_query_matches_reference_sql(name, tables, results, folders):
    assert_same_table(
        results[name, tables].result(), run_sql(expected_sql(name), folders[tables])
    )
