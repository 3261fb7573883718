"""Payment updates that later runs stage for invoices already in staging."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.operators.skew import salted_join
from fleetledger.sources.schemas import TIME


def merge_payments(headers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest payment and check date to each header, recording the update time in `updated_at`.

    An update applies only if it was staged after the header. Tracking `updated_at` makes the merge
    idempotent and prevents out-of-order updates from overwriting newer ones.
    """
    if "updated_at" not in headers.columns:
        headers = derive(headers, updated_at=f"CAST(NULL AS {TIME})")
    timestamped = updates.filter("staged_at IS NOT NULL")
    latest = aggregate_by(
        timestamped,
        ["invoice_id"],
        latest="max(struct(staged_at AS updated_at, payment, check_date))",
    )
    is_newer = """(creation_date IS NULL OR latest.updated_at > creation_date)
                 AND latest > struct(updated_at, payment, check_date)"""
    merge_exprs = {
        name: f"IF({is_newer}, latest.{name}, {name})"
        for name in ("payment", "check_date", "updated_at")
    }
    return derive(headers.join(latest, "invoice_id", "left"), **merge_exprs).drop(
        "latest"
    )


def find_invalid_updates(headers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return updates that lack a matching header or a timestamp, with a `reason` column."""
    header_keys = headers.selectExpr("invoice_id", "true AS has_header")
    reason_expr = "CASE WHEN has_header IS NULL THEN 'no_header' WHEN staged_at IS NULL THEN 'no_time' END"
    checked_updates = derive(
        salted_join(updates, header_keys, ["invoice_id"], "left"), reason=reason_expr
    )
    return checked_updates.filter("reason IS NOT NULL").drop("has_header")
