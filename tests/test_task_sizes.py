"""Test that task size stays bounded as input grows and that results are independent of the task count."""

import pytest

from fleetledger.invoices.lines import summarize_lines
from fleetledger.operators.ordered import build_ordered_groups, running_row_number
from fleetledger.operators.skew import MAX_TASK_ROWS_SETTING
from fleetledger.portable_sql import render_statement
from fleetledger.reports.queries import vehicle_acquisition_cost
from tests.support import assert_matches_sql, to_multiset, line, read_rows, settings

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def tiny_tasks(spark, tiny_parts):
    """Simulate tables that are far too large for the session's shuffle partition count."""
    conf_overrides = {
        MAX_TASK_ROWS_SETTING: str(TASK_ROWS),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


def count_rows_per_partition(df) -> list[int]:
    return list(to_multiset(df.selectExpr("spark_partition_id()")).values())


@pytest.mark.parametrize("invoices", [500, 3000])
def test_line_summary_task_size_is_bounded(store_of, invoices):
    lines_df = store_of(invoice_lines=map(line, range(invoices))).read("invoice_lines")
    partition_sizes = count_rows_per_partition(summarize_lines(lines_df))
    assert sum(partition_sizes) == invoices
    assert max(partition_sizes) < 2 * TASK_ROWS


@pytest.mark.parametrize("copies", [0, 1000])
def test_skewed_group_sort_task_size_is_bounded(spark, copies):
    df = spark.range(-copies, 4000).selectExpr(
        "id div 4000 AS key", "greatest(id, 0) AS id"
    )
    numbered_df = (
        build_ordered_groups(df, ["key"], ["id"], count_copies=True)
        .scan(place=running_row_number())
        .rows()
    )
    partition_sizes = count_rows_per_partition(
        numbered_df.filter(f"place = id + 1 AND copies = IF(id = 0, {copies + 1}, 1)")
    )
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 4 * TASK_ROWS


def test_acquisition_costs_match_sql_when_split_across_tasks(spark, awkward):
    assert len(read_rows(awkward, "invoice_lines")) > 4 * TASK_ROWS
    costs = vehicle_acquisition_cost(spark, awkward).toArrow()
    assert_matches_sql(costs, awkward, render_statement("vehicle_acquisition_cost"))
