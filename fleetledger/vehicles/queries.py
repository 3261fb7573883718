"""Read-only vehicle queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.schemas import read_table, read_tables
from fleetledger.vehicles import (
    feed,
    identity,
    master,
    organizations,
    timeline,
    value_sets,
)


def _read_parsed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.parse_records(read_table(spark, sf_dir, "vehicle_feed"))


def _read_listed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.parse_listed_records(
        *read_tables(spark, sf_dir, "vehicle_feed", "feed_runs")
    )


def vehicle_feed_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw record as typed columns, with its first invalid date field and source file."""
    records = feed.parse_all_records(
        *read_tables(spark, sf_dir, "vehicle_feed", "feed_runs")
    )
    lineage_columns = ["file_name", "object_number", "invoked_by AS created_by"]
    return records.selectExpr(
        "record_id", "run_id", *feed.LAYOUT, "bad_field", *lineage_columns
    )


def vehicle_org_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the organization that a load would assign to each record."""
    records = organizations.with_organization(
        _read_parsed_records(spark, sf_dir), read_table(spark, sf_dir, "lookup_values")
    )
    return records.select("record_id", "country", "lookup_rows", "org_id")


def vehicle_missing_org_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the countries in the feed whose organization lookup is missing or ambiguous."""
    return organizations.find_missing_organizations(
        _read_parsed_records(spark, sf_dir), read_table(spark, sf_dir, "lookup_values")
    )


def vehicle_merge_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview, per run, how loading the staged feed would change the master."""
    return master.audit_merge(
        read_table(spark, sf_dir, "vehicle_master"), _read_listed_records(spark, sf_dir)
    )


def vehicle_value_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger change requests from the staged movement files."""
    return value_sets.build_change_requests(_read_listed_records(spark, sf_dir))


def vehicle_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vehicles that a single run loaded into the master more than once."""
    return master.build_duplicate_report(read_table(spark, sf_dir, "vehicle_master"))


def vehicle_staging_leftovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw records that a load would leave in staging, each with its rejection reason."""
    return feed.find_unloadable_records(
        *read_tables(spark, sf_dir, "vehicle_feed", "feed_runs")
    )


def vehicle_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster VINs by shared units and plates, which can make retention matches ambiguous."""
    return identity.find_identity_clusters(
        read_table(spark, sf_dir, "vehicle_master"), _read_parsed_records(spark, sf_dir)
    )


def plate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of vehicles that had the same plate at the same time."""
    return identity.find_plate_conflicts(
        read_table(spark, sf_dir, "vehicle_master"), _read_listed_records(spark, sf_dir)
    )


def mileage_rollbacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings where a vehicle's mileage decreased."""
    return timeline.find_mileage_rollbacks(_read_listed_records(spark, sf_dir))


def fleet_daily_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's fleet size, additions and removals for every day of the staged feed."""
    movements = feed.get_movement_records(
        *read_tables(spark, sf_dir, "vehicle_feed", "feed_runs")
    )
    return timeline.compute_daily_fleet_size(
        read_table(spark, sf_dir, "vehicle_master"), movements
    )


def value_set_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mismatches between the ledger's value set and the master, each with the change that corrects it."""
    changes, vehicles = read_tables(spark, sf_dir, "value_changes", "vehicle_master")
    return value_sets.reconcile_value_set(value_sets.apply_changes(changes), vehicles)
