"""Purchase order spend and cluster reports derived from invoices."""

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import total
from fleetledger.functions.expressions import all_not_null, derive, aggregate_by
from fleetledger.invoices.lines import STAGING_KEY, deduplicate_lines
from fleetledger.operators.components import find_components_by_link
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize


def compute_order_spend(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order's billed, paid and cancelled amounts and its top invoice from the current invoice lines."""
    po_lines = lines.filter("po_header_id IS NOT NULL")
    invoice_shares = aggregate_by(
        deduplicate_lines(po_lines),
        [*STAGING_KEY, "po_header_id"],
        share=total("amount"),
        cancelled_share=total("amount", "cancel_flag = 'Y'"),
    )
    return aggregate_by(
        salted_join(
            invoice_shares,
            headers.select(*STAGING_KEY, "vin", "payment"),
            STAGING_KEY,
            like=po_lines,
        ),
        ["po_header_id"],
        invoices="count(*)",
        vehicles="count(DISTINCT vin)",
        billed=total("share"),
        paid=total("share", "payment = 'Y'"),
        cancelled=total("cancelled_share"),
        top_invoice_id="min_by(invoice_id, (-share, invoice_id))",
    )


def find_order_clusters(lines: DataFrame) -> DataFrame:
    """Assign each order to a cluster: the connected component of orders linked by shared invoices."""
    po_lines = lines.filter(all_not_null("invoice_id", "po_header_id"))
    edges = materialize(
        po_lines.selectExpr("po_header_id AS node", "invoice_id AS link").distinct()
    )

    # All of an invoice's orders are in the same cluster, so count the invoice once, against its lowest order ID.
    min_order_per_invoice = aggregate_by(edges, ["link"], node="min(node)")
    combined = min_order_per_invoice.unionByName(
        edges.select("node"), allowMissingColumns=True
    )
    orders = aggregate_by(combined, ["node"], invoices="count(link)").join(
        find_components_by_link(edges), "node", "left"
    )
    orders = materialize(derive(orders, component="coalesce(component, node)"))

    clusters = aggregate_by(
        orders,
        ["component"],
        cluster_id="min(node)",
        cluster_orders="count(*)",
        cluster_invoices="sum(invoices)",
    )
    members = salted_join(orders, clusters, ["component"])
    return members.selectExpr(
        "node AS po_header_id", "cluster_id", "cluster_orders", "cluster_invoices"
    )
