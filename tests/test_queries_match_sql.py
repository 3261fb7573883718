"""Compare each query that has a SQL equivalent against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetledger.cli import discover_queries
from fleetledger.operators.skew import MIN_PART_ROWS_SETTING
from fleetledger.portable_sql import has_statement, render_statement
from fleetledger.sources.scratch import get_checkpoint_dir
from tests.support import (
    TINY_PART_ROWS,
    assert_matches_sql,
    get_sample_folder,
    write_tables,
)

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}
END_TO_END_JOBS = ["vehicle_daily_cycle", "invoice_daily_cycle", "backlog_region_lists"]

# The edge-case ("awkward") dataset runs with its hot keys split; the others use the default settings.
CASES = [(name, "awkward") for name in QUERIES]
CASES += [
    (name, dataset) for name in END_TO_END_JOBS for dataset in ("sample", "empty")
]


@pytest.fixture(scope="module")
def folders(awkward, tmp_path_factory) -> dict[str, str]:
    empty_folder = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "awkward": awkward,
        "sample": get_sample_folder("sf0.001"),
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected case to a future. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name: str, dataset: str):
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(MIN_PART_ROWS_SETTING, TINY_PART_ROWS)
        return QUERIES[name](session, folders[dataset]).toArrow()

    get_checkpoint_dir(spark)
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, folders, case):
    name, dataset = case
    assert_matches_sql(results[case].result(), folders[dataset], render_statement(name))
