"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from fleetledger.portable_sql import render_statement
from fleetledger.sketches import queries, staging, vehicles
from fleetledger.sources.schemas import BUCKET_CODES, TABLES
from tests.support import read_rows, run_sql, get_sample_folder


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_sample_folder("sf0.01")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_vehicles(spark, folder):
    sql = f"""SELECT country, strftime(received_at, '%Y-%m') AS feed_month,
                  count(*) AS records, count(DISTINCT vin) AS vins
              FROM ({render_statement("feed_records")}) WHERE listed AND vin IS NOT NULL AND country IS NOT NULL
              GROUP BY CUBE (country, feed_month)"""
    exact_rows = run_sql(folder, sql).to_pylist()
    estimates = {
        tuple(row[:2]): tuple(row[2:])
        for row in queries.approx_distinct_vehicles(spark, folder).collect()
    }
    assert estimates == {
        (row["country"], row["feed_month"]): (row["records"], approx_count(row["vins"]))
        for row in exact_rows
    }


def test_amount_quantiles(spark, folder):
    amounts_by_group = defaultdict(list)
    for row in read_rows(folder, "invoice_lines"):
        if row["amount"] is not None and row["tag"] in BUCKET_CODES:
            amounts_by_group[row["org_id"], row["tag"]].append(row["amount"])
    for row in queries.approx_amount_quantiles(spark, folder).collect():
        amounts = sorted(amounts_by_group.pop((row.org_id, row.tag)))
        assert (row.row_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in staging.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(amounts)))
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )
    assert not amounts_by_group


def test_amount_quantiles_beyond_sketch_capacity(spark):
    lines_df = spark.range(200_000).selectExpr(
        "1L AS org_id", "'BO' AS tag", "CAST(id AS decimal(18,3)) AS amount"
    )
    row = staging.estimate_amount_quantiles(lines_df).first()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [100_000, 180_000, 198_000], abs=1000
    )


def test_frequent_orders_beyond_sketch_capacity(spark):
    order_id_expr = "CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 2500 = 2 THEN -2 WHEN id % 4 = 0 THEN -3 ELSE id END"
    estimates = staging.find_frequent_orders(
        spark.range(300_000).selectExpr(f"{order_id_expr} AS po_header_id")
    ).collect()
    assert {row.po_header_id: row.estimated_rows for row in estimates} == pytest.approx(
        {-1: 300, -3: 75_000}, abs=150
    )
    assert {row.total_rows for row in estimates} == {300_000}


def test_frequent_orders(spark, folder):
    counts = Counter(row["po_header_id"] for row in read_rows(folder, "invoice_lines"))
    del counts[None]
    tolerance = counts.total() * 0.0005
    estimates = {
        row.po_header_id: row.estimated_rows
        for row in queries.approx_frequent_orders(spark, folder).collect()
    }
    assert estimates.keys() >= {
        order_id for order_id, count in counts.items() if count >= 2 * tolerance
    }
    assert all(
        counts[order_id] >= tolerance >= abs(counts[order_id] - estimate)
        for order_id, estimate in estimates.items()
    )


def test_vin_screen_has_no_false_negatives(spark, folder):
    known_vins = {row["vin"] for row in read_rows(folder, "vehicle_master")}
    invoice_counts = Counter(
        row["vin"]
        for row in read_rows(folder, "invoice_headers")
        if row["vin"] is not None
    )
    screened_rows = queries.approx_known_vin_screen(spark, folder).collect()
    assert {row.vin: row.invoices for row in screened_rows} == invoice_counts
    candidate_vins = {row.vin for row in screened_rows if row.maybe_known}
    assert candidate_vins >= invoice_counts.keys() & known_vins
    assert (
        len(candidate_vins - known_vins)
        <= 0.02 * len(invoice_counts.keys() - known_vins) + 3
    )


def test_vin_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    vins_df = spark.range(200_000).selectExpr("id", "concat('QTEST', id) AS vin")
    vehicles.build_vin_filter(vins_df.filter("id < 100000")).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path / "filter").iterdir())
        < 4 * 100_000
    )
    screened_df = vehicles.screen_vins(
        vins_df, spark.read.parquet(str(tmp_path / "filter"))
    )
    assert 100_000 <= screened_df.filter("maybe_known").count() < 100_500


def test_staging_profile(spark, folder):
    expected = {}
    for table in ("invoice_headers", "invoice_lines"):
        rows = read_rows(folder, table)
        for column, data_type in TABLES[table].items():
            values = [row[column] for row in rows if row[column] is not None]
            max_length = (
                max(map(len, values), default=None) if data_type == "string" else None
            )
            expected[table, column] = (
                len(rows),
                len(rows) - len(values),
                max_length,
                approx_count(len(set(values))),
            )
    profile = queries.approx_staging_profile(spark, folder).collect()
    assert {tuple(row[:2]): tuple(row[2:]) for row in profile} == expected
