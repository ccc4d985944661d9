"""Compare every named query that has an exact result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from logwright.plans import loads, loads_sql
from logwright.plans.catalogue import QUERIES
from logwright.sources.datasets import read_dataset
from tests.comparison import assert_same_table, run_sql


def _get_query_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.001") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since one query this small leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(
        filter(None, (test.callspec.params.get("name") for test in tests))
    )

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_query_sql(name)])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(results[name].result(), run_sql(_get_query_sql(name), data_dir))


def test_dead_letter_insert_assigns_unique_ids_and_preserves_existing_rows(
    spark, data_dir
):
    rejects_df = loads.insert_new_rejects(spark, data_dir)
    assert_same_table(
        rejects_df.drop("id"), run_sql(loads_sql.DEAD_LETTERS_WITHOUT_IDS, data_dir)
    )
    assert rejects_df.select("id").dropna().distinct().count() == rejects_df.count()
    assert (
        read_dataset(spark, data_dir, "stored_rejects").exceptAll(rejects_df).isEmpty()
    )


def test_replaced_rankings_get_unique_ids(spark, data_dir):
    rankings_df = loads.replace_top_ips(spark, data_dir)
    assert_same_table(
        rankings_df.drop("id"), run_sql(loads_sql.RANKINGS_WITHOUT_IDS, data_dir)
    )
    assert rankings_df.select("id").dropna().distinct().count() == rankings_df.count()
