"""Detect ambiguous vehicle identities caused by reused license plates or unit numbers."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import all_not_null, derive, aggregate_by
from fleetledger.operators.components import find_components_by_link
from fleetledger.operators.ranges import overlapping_spans
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize
from fleetledger.vehicles.feed import PLACEHOLDER_PLATE


def find_plate_conflicts(master: DataFrame, records: DataFrame) -> DataFrame:
    """Return pairs of VINs that had the same plate in the same country during overlapping periods.

    A VIN's period runs from its first to its last observation with that plate, in either the master
    or the records of listed runs.
    """
    plate_key = ["country", "license"]
    master_observations = master.selectExpr(
        *plate_key, "vin", "creation_date AS seen_at"
    )
    observations = master_observations.union(
        records.select(*plate_key, "vin", "received_at")
    )
    valid_observations = observations.filter(
        f"{all_not_null(*plate_key, 'vin', 'seen_at')} AND license <> '{PLACEHOLDER_PLATE}'"
    )
    spans = materialize(
        aggregate_by(
            valid_observations,
            [*plate_key, "vin"],
            first_seen="min(seen_at)",
            last_seen="max(seen_at)",
        )
    )
    return overlapping_spans(
        spans, plate_key, "vin", "first_seen", "last_seen"
    ).selectExpr(
        *plate_key,
        "least(earlier.vin, later.vin) AS vin_a",
        "greatest(earlier.vin, later.vin) AS vin_b",
        "later.first_seen AS overlap_from",
        "least(earlier.last_seen, later.last_seen) AS overlap_to",
    )


def find_identity_clusters(master: DataFrame, records: DataFrame) -> DataFrame:
    """Assign each VIN to a connected component, linking VINs that share a unit or plate within a country."""
    columns = [
        "vin",
        "country",
        "unit",
        f"nullif(license, '{PLACEHOLDER_PLATE}') AS license",
    ]
    all_observations = master.selectExpr(*columns).union(records.selectExpr(*columns))
    observations = materialize(all_observations.filter("vin IS NOT NULL").distinct())

    identifiers = observations.selectExpr(
        "vin", "country", "stack(2, false, unit, true, license) AS (is_plate, mark)"
    )
    links = identifiers.filter(all_not_null("country", "mark")).selectExpr(
        "vin AS node", "(country, is_plate, mark) AS link"
    )
    vin_components = materialize(
        find_components_by_link(links).withColumnRenamed("node", "vin")
    )

    clusters = aggregate_by(
        vin_components, ["component"], cluster_vin="min(vin)", cluster_size="count(*)"
    )
    members = salted_join(vin_components, clusters, ["component"]).drop("component")
    vins = observations.select("vin").distinct().join(members, "vin", "left")
    return derive(
        vins,
        cluster_vin="coalesce(cluster_vin, vin)",
        cluster_size="coalesce(cluster_size, 1)",
    )
