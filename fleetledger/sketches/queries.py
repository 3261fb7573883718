"""Approximate queries over a directory of tables. Sketches are written to a new scratch directory and read back."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sketches import staging, vehicles
from fleetledger.sources.schemas import read_table
from fleetledger.sources.store import Store


def approx_distinct_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct vehicles by country and month using only the stored per-run sketches."""
    store = Store.scratch(spark, sf_dir)
    vehicles.store_run_summaries(store)
    return vehicles.estimate_distinct_vehicles(store.read(vehicles.RUN_SUMMARIES))


def approx_known_vin_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify invoice VINs that are definitely not in the vehicle master using only the stored Bloom filter."""
    store = Store.scratch(spark, sf_dir)
    vehicles.store_vin_filter(store)
    return vehicles.screen_vins(
        store.read("invoice_headers"), store.read(vehicles.VIN_FILTER)
    )


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate line amount quantiles per organization and cost bucket, for use as review thresholds."""
    return staging.estimate_amount_quantiles(read_table(spark, sf_dir, "invoice_lines"))


def approx_frequent_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent purchase orders in the staged invoice lines."""
    return staging.find_frequent_orders(read_table(spark, sf_dir, "invoice_lines"))


def approx_staging_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each header and line staging column: null count, approximate distinct count and maximum length."""
    header_profile, line_profile = (
        staging.profile_columns(read_table(spark, sf_dir, name), name)
        for name in ("invoice_headers", "invoice_lines")
    )
    return header_profile.union(line_profile)
