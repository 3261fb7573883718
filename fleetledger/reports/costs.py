"""Fleet cost reports by cost bucket and by vehicle model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.amounts import total
from fleetledger.functions.dates import parse_leading_date
from fleetledger.functions.expressions import (
    derive,
    nulls_last_key,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.invoices.lines import summarize_lines, with_line_summary
from fleetledger.invoices.releases import OUTBOUND_STATUSES
from fleetledger.operators.ordered import build_ordered_groups, running_row_number
from fleetledger.sources.schemas import BUCKETS
from fleetledger.sources.scratch import materialize


def roll_up_buckets(state: DataFrame) -> DataFrame:
    """Roll up sent and paid cost per bucket: overall (`depth` 0) and by region (1), organization (2) and month (3)."""
    levels = ["region", "org_id", "invoice_month"]
    month_expr = (
        f"IF({parse_leading_date('invoice_date')} IS NULL, NULL, left(invoice_date, 7))"
    )
    invoices = derive(
        state.filter(null_safe_isin("sent_status", OUTBOUND_STATUSES)),
        invoice_month=month_expr,
    )

    # Pre-aggregate so that only the totals, not the invoices, fan out across eleven buckets and four grouping sets.
    monthly_totals = aggregate_by(
        invoices,
        levels,
        **{f"entries_{bucket}": f"count_if({bucket} <> 0)" for bucket in BUCKETS},
        **{f"total_{bucket}": total(bucket) for bucket in BUCKETS},
    )
    stack_args = ", ".join(
        f"'{bucket.upper()}', entries_{bucket}, total_{bucket}" for bucket in BUCKETS
    )
    unpivoted = monthly_totals.selectExpr(
        *levels, f"stack({len(BUCKETS)}, {stack_args}) AS (bucket, entries, cost)"
    )
    grouping_sets = [["bucket", *levels[:depth]] for depth in range(len(levels) + 1)]
    totals = (
        unpivoted.filter("entries > 0")
        .groupingSets(grouping_sets, "bucket", *levels)
        .agg(
            F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(entries) AS invoices"),
            F.expr(f"{total('cost')} AS amount"),
        )
    )
    return totals.select("bucket", "depth", *levels, "invoices", "amount")


def compute_acquisition_costs(
    headers: DataFrame, lines: DataFrame, master: DataFrame
) -> DataFrame:
    """Compute the total and median cost of invoiced vehicles per country and model.

    Vehicles are grouped by their latest master row. The median is exact; even counts use the lower middle value.
    """
    invoices = with_line_summary(
        headers.filter("vin IS NOT NULL"), summarize_lines(lines)
    )
    costs = aggregate_by(
        invoices, ["vin"], headers="count(*)", cost=total("total_cost")
    )

    latest_first = nulls_last_key(
        ["(TIMESTAMP_NTZ '1970-01-01' - creation_date)", "country", "model"]
    )
    latest_attributes = aggregate_by(
        master, ["vin"], kind=f"min_by(struct(country, model), {latest_first})"
    )
    vehicles = materialize(costs.join(latest_attributes, "vin"))

    totals = aggregate_by(
        vehicles,
        ["kind"],
        vehicles="count(*)",
        invoices="sum(headers)",
        total_cost=total("cost"),
    )
    ranked = (
        build_ordered_groups(vehicles, ["kind"], ["cost", "vin"])
        .scan(place=running_row_number())
        .rows()
    )
    medians = ranked.join(
        derive(totals, place="(vehicles + 1) div 2"), ["kind", "place"]
    )
    return medians.selectExpr(
        "kind.*", "vehicles", "invoices", "total_cost", "cost AS median_cost"
    )
