"""Select, count and paginate the staged invoices that an extract processes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import (
    all_not_null,
    batch_number_expr,
    derive,
    literal,
    null_safe_isin,
)
from fleetledger.invoices.releases import FINAL_STATUSES, Release
from fleetledger.operators.ordered import build_ordered_groups, running_row_number

PAGE_SIZE = 100
IS_FINAL = null_safe_isin("sent_status", FINAL_STATUSES)
# Starting status for the rules. A selected invoice with a final status is reprocessed from scratch.
START_STATUS = f"IF({IS_FINAL}, NULL, sent_status)"


@dataclass(frozen=True)
class Scope:
    """The subset of staging to process (all by default). Each region is paginated by ascending invoice id."""

    region: str | None = None
    run_id: str | None = None
    offset: int = 0
    limit: int | None = None

    def __post_init__(self):
        if self.offset < 0 or (self.limit or 0) < 0:
            raise ValueError("offset and limit must not be negative")


FULL_SCOPE = Scope()


def _matches(column: str, value: str | None) -> str:
    return (
        f"({column} IS NOT NULL)" if value is None else f"({column} = {literal(value)})"
    )


def is_selected(release: Release, scope: Scope = FULL_SCOPE) -> str:
    """Build the release's selection predicate for headers joined to their state, before pagination."""
    in_region = _matches("header_region", scope.region)
    in_run = _matches("header_run_id", scope.run_id)
    if not release.knows_runs:
        in_region = "true" if scope.region is None else in_region
        in_run = "true" if scope.run_id is None else in_run
    if release.reopens_final:
        return f"({in_region} AND {in_run})"
    # Invoices with a null status are retried on every run because they are never restaged.
    return f"({in_region} AND NOT {IS_FINAL} AND ({in_run} OR sent_status IS NULL))"


def select_invoices(
    invoices: DataFrame, release: Release, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Filter a worksheet, or headers joined to their state, to the invoices that an extract processes."""
    selected = invoices.filter(is_selected(release, scope))
    if not scope.offset and scope.limit is None:
        return selected
    numbered = (
        build_ordered_groups(selected, ["header_region"], ["invoice_id"])
        .scan(row_no=running_row_number())
        .rows()
    )
    page = numbered.filter(f"row_no > {scope.offset}")
    if scope.limit is not None:
        page = page.filter(f"row_no <= {scope.offset + scope.limit}")
    return page.drop("row_no")


def assign_pages(headers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each selectable header a row number, page number and page offset within its region."""
    page_no = batch_number_expr("row_no", page_size)
    staged = headers.filter(all_not_null("region", "run_id")).select(
        "invoice_id", "region"
    )
    numbered = (
        build_ordered_groups(staged, ["region"], ["invoice_id"])
        .scan(row_no=running_row_number())
        .rows()
    )
    return derive(
        numbered, page_no=page_no, page_offset=f"({page_no} - 1) * {page_size}"
    )


def count_invoices(
    headers: DataFrame,
    state: DataFrame,
    region: str | None = None,
    run_id: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Count invoices, open invoices and pages per region and run. Rows with a null `run_id` are region subtotals."""
    staged = headers.filter(
        f"{_matches('region', region)} AND {_matches('run_id', run_id)}"
    )
    closed = state.filter(IS_FINAL).select("invoice_id", "sent_status")
    invoices = staged.join(closed, "invoice_id", "left")
    return invoices.groupingSets(
        [["region", "run_id"], ["region"]], "region", "run_id"
    ).agg(
        F.expr("count(*) AS invoices"),
        F.expr("count_if(sent_status IS NULL) AS open_invoices"),
        F.expr(f"{batch_number_expr('count(*)', page_size)} AS pages"),
    )
