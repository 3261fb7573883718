"""Look up the organization that owns each country's vehicles."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, null_safe_isin, aggregate_by
from fleetledger.operators.skew import lookup_join

ORGANIZATION_LOOKUP = "FLEET_LOAD_ORG_ID"
# Country codes whose vehicles are assigned an organization.
SERVED_COUNTRIES = "A2 NZ AU HA HF HL HN CN BJ SH SA AA AN BE FR F3 G2 GE IT I2 LU NE NF SP SZ UK".split()


def with_organization(records: DataFrame, lookup_values: DataFrame) -> DataFrame:
    """Add `org_id` and `lookup_rows`, the number of lookup entries for the row's country.

    `org_id` is set only for served countries with exactly one entry. Multiple entries are
    ambiguous, and a missing value must not be filled in from another record.
    """
    org_entries = lookup_values.filter(
        f"lookup_type = '{ORGANIZATION_LOOKUP}'"
    ).withColumnRenamed("lookup_code", "country")
    org_by_country = aggregate_by(
        org_entries,
        ["country"],
        lookup_rows="count(*)",
        org_id=f"CASE WHEN count(*) = 1 AND {null_safe_isin('country', SERVED_COUNTRIES)} THEN max(meaning) END",
    )
    return derive(
        lookup_join(records, org_by_country, ["country"], "left"),
        lookup_rows="coalesce(lookup_rows, 0)",
    )


def find_missing_organizations(
    records: DataFrame, lookup_values: DataFrame
) -> DataFrame:
    """Return countries with a missing or ambiguous lookup entry, with counts of affected records and runs."""
    country_stats = aggregate_by(
        records,
        ["country"],
        records="count(*)",
        runs="count(DISTINCT run_id)",
        first_record_id="min(record_id)",
    )
    failed_lookups = with_organization(country_stats, lookup_values).filter(
        "lookup_rows <> 1"
    )
    problem_expr = "IF(lookup_rows = 0, 'missing', 'ambiguous') AS problem"
    return failed_lookups.selectExpr(
        "country", problem_expr, "records", "runs", "first_record_id"
    )
