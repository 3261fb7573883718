"""Match purchase invoices to vehicles by VIN."""

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import total
from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.functions.text import ascii_upper, clean_identifier
from fleetledger.invoices.checks import VIN_LENGTH
from fleetledger.operators.ordered import running_last, build_ordered_groups
from fleetledger.operators.skew import salted_join


def reconcile_vins(
    headers: DataFrame, state: DataFrame, master: DataFrame, records: DataFrame
) -> DataFrame:
    """Report whether each VIN was invoiced, delivered or both, ignoring case and leading or trailing spaces."""
    columns = ["vin", "'invoice' AS source", "dealer_invoice_amt"]
    state_only = state.join(headers, "invoice_id", "left_anti")
    combined = (
        headers.selectExpr(*columns)
        .union(state_only.selectExpr(*columns))
        .union(master.selectExpr("vin", "'master'", "NULL"))
        .union(records.selectExpr("vin", "'feed'", "NULL"))
    )
    vin_totals = aggregate_by(
        derive(combined.filter("trim(vin) <> ''"), vin=ascii_upper("trim(vin)")),
        ["vin"],
        invoices="count_if(source = 'invoice')",
        master_rows="count_if(source = 'master')",
        feed_records="count_if(source = 'feed')",
        net_amount=total("dealer_invoice_amt"),
    )
    finding_expr = """CASE WHEN invoices = 0 THEN 'not_invoiced' WHEN master_rows > 0 THEN 'matched'
                      WHEN feed_records > 0 THEN 'waiting' ELSE 'no_vehicle' END"""
    return derive(vin_totals, finding=finding_expr)


def join_vehicles_as_of_staging(headers: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each header to the latest listed feed record for its VIN at the time the header was staged.

    Headers and records are unioned and scanned in time order per VIN to avoid a many-to-many join.
    Headers have a null `run_id`, so they sort after records with the same timestamp.
    """
    snapshot_expr = (
        "struct(record_id, received_at, country, license, status_code) AS report"
    )
    records_with_vin = records.filter("vin IS NOT NULL")
    feed_events = records_with_vin.selectExpr(
        "vin", "received_at AS instant", "run_id", "record_id", snapshot_expr
    )
    invoice_events = headers.selectExpr(
        "vin", "creation_date AS instant", "invoice_id", "plate_number"
    )
    events = feed_events.unionByName(invoice_events, allowMissingColumns=True)

    events_by_vin = build_ordered_groups(
        events, ["vin"], ["instant", "run_id", "record_id", "invoice_id"]
    )
    enriched = (
        events_by_vin.scan(latest=running_last("report"))
        .rows()
        .filter("invoice_id IS NOT NULL")
    )
    result = derive(enriched, latest="IF(instant IS NULL, NULL, latest)")
    return result.selectExpr(
        "invoice_id", "latest.*", "latest.license <> plate_number AS plate_differs"
    )


def suggest_vins(headers: DataFrame, master: DataFrame) -> DataFrame:
    """For each invoice with an unknown VIN, return all known VINs within edit distance 1 of the normalized VIN.

    Both sides are exploded into patterns with at most one wildcard, which serve as the join key.
    A pattern matches at most 36 known VINs, even though whole model ranges share a VIN prefix.
    """
    known_vins = (
        master.filter(rf"vin RLIKE r'\A[A-Z0-9]{{{VIN_LENGTH}}}\z'")
        .select("vin")
        .distinct()
    )
    unknown_vins = (
        headers.filter("vin IS NOT NULL")
        .select("vin")
        .distinct()
        .join(known_vins, "vin", "left_anti")
    )

    index_patterns = (
        f"array_append({_build_edits_expr('vin', VIN_LENGTH, '?', 1)}, vin)"
    )
    index = known_vins.selectExpr(
        "vin AS candidate_vin", f"explode({index_patterns}) AS pattern"
    )
    probe_patterns = f"""CASE length(clean_vin)
                     WHEN {VIN_LENGTH - 1} THEN {_build_edits_expr("clean_vin", VIN_LENGTH, "?", 0)}
                     WHEN {VIN_LENGTH} THEN {_build_edits_expr("clean_vin", VIN_LENGTH, "?", 1)}
                     WHEN {VIN_LENGTH + 1} THEN {_build_edits_expr("clean_vin", VIN_LENGTH + 1, "", 1)} END"""
    probes = derive(
        derive(unknown_vins, clean_vin=clean_identifier("vin")),
        pattern=f"explode({probe_patterns})",
    )

    # Hashes are cheaper to shuffle and sort than patterns. Spark estimates an explode's size from its input,
    # so without the merge hint it might broadcast a side that is far too large.
    probes, index = (derive(df, pattern="xxhash64(pattern)") for df in (probes, index))
    matches = probes.hint("merge").join(index, "pattern").drop("pattern")
    candidates = matches.filter("levenshtein(clean_vin, candidate_vin) <= 1").distinct()

    suggestions = salted_join(headers.select("invoice_id", "vin"), candidates, ["vin"])
    distance_expr = "int(candidate_vin <> clean_vin) AS distance"
    return suggestions.selectExpr(
        "invoice_id", "candidate_vin", "clean_vin", distance_expr
    )


def _build_edits_expr(
    column: str, num_positions: int, replacement: str, length: int
) -> str:
    """Build a SQL array of `column` variants, replacing `length` characters with `replacement` at each position."""
    edits = (
        f"overlay({column}, '{replacement}', {position}, {length})"
        for position in range(1, num_positions + 1)
    )
    return f"array({', '.join(edits)})"
