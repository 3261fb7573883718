"""Read-only queries that run individual steps of the invoice extract against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.expressions import all_not_null, derive, aggregate_by
from fleetledger.invoices import backfill, backlog, checks, lines, rules, selection
from fleetledger.invoices.releases import REPROCESS
from fleetledger.invoices.worksheet import EXTRACT_INPUTS, build_worksheet, with_state
from fleetledger.period import CLOSING_TIME
from fleetledger.sources.schemas import BUCKETS, read_table, read_tables


def _load_summarized_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    headers, line_rows = read_tables(spark, sf_dir, "invoice_headers", "invoice_lines")
    return lines.with_line_summary(headers, lines.summarize_lines(line_rows))


def invoice_eligible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged invoices eligible for extraction, with their starting status."""
    invoices = with_state(
        *read_tables(spark, sf_dir, "invoice_headers", "extract_state")
    )
    return selection.select_invoices(invoices, REPROCESS).selectExpr(
        "invoice_id",
        "header_region AS region",
        "header_run_id AS run_id",
        "was_stored",
        "sent_status AS stored_status",
        f"{selection.IS_FINAL} AS reopened",
        f"{selection.START_STATUS} AS start_status",
    )


def invoice_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invoices and pages per region and run."""
    return selection.count_invoices(
        *read_tables(spark, sf_dir, "invoice_headers", "extract_state")
    )


def invoice_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's page in a paginated extract."""
    return selection.assign_pages(read_table(spark, sf_dir, "invoice_headers"))


def invoice_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after inserting new invoices and resetting restarted ones, before validation."""
    headers, state = read_tables(spark, sf_dir, "invoice_headers", "extract_state")
    staged = headers.filter(all_not_null("region", "run_id"))
    columns = """invoice_id change invoice_number invoice_date dealer_invoice_amt vendor_number organization vin region
                 payment_flag payment_date sent_status error_flag error_desc run_id creation_date created_by
                 last_update_date"""
    seeded = rules.seed(with_state(staged, state), CLOSING_TIME)
    unchanged = derive(state.join(staged, "invoice_id", "left_anti"), change="'kept'")
    return seeded.selectExpr(*columns.split()).union(
        unchanged.selectExpr(*columns.split())
    )


def invoice_header_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag staged invoices that are credit notes or have a malformed VIN, with their error messages."""
    checked = checks.check_headers(read_table(spark, sf_dir, "invoice_headers"))
    return checked.selectExpr(
        "invoice_id", "is_credit", "bad_vin", "header_error AS error_desc"
    )


def invoice_line_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's deduplicated current line rows, numbered in validation order."""
    line_rows = lines.sequence_rows(
        *read_tables(spark, sf_dir, "invoice_headers", "invoice_lines")
    )
    columns = "invoice_id seq line_number po_distribution_id ccid amount discount tag line_type starts_line"
    return line_rows.selectExpr(*columns.split())


def invoice_company_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each invoice with line rows, return its company and the number of rows booked to another company."""
    invoices = _load_summarized_invoices(spark, sf_dir).filter("row_count IS NOT NULL")
    company_columns = ["company.org_id AS org_id", "company.segment1 AS company_code"]
    first_mismatch = (
        "IF(mismatches > 0, rows_before_mismatch + 1, NULL) AS first_mismatch"
    )
    return invoices.selectExpr(
        "invoice_id", *company_columns, "row_count", "mismatches", first_mismatch
    )


def invoice_multi_po_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each invoice with line rows, count purchase order changes between consecutive rows."""
    invoices = _load_summarized_invoices(spark, sf_dir).filter("row_count IS NOT NULL")
    multi_po = "unmatched_changes + matched_changes > 0 AS multi_po"
    return invoices.selectExpr(
        "invoice_id", "unmatched_changes", "matched_changes", multi_po
    )


def invoice_bucket_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's totals for the eleven cost buckets, counting each line's discount once."""
    bucket_columns = (f"coalesce(total_{bucket}, 0) AS {bucket}" for bucket in BUCKETS)
    return _load_summarized_invoices(spark, sf_dir).selectExpr(
        "invoice_id", *bucket_columns, "unmapped_rows"
    )


def invoice_error_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error message for each invoice whose line rows fail the company, PO or bucket checks."""
    invalid_invoices = _load_summarized_invoices(spark, sf_dir).filter(
        "line_error IS NOT NULL"
    )
    return invalid_invoices.selectExpr("invoice_id", "line_error AS error_desc")


def invoice_line_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PO source, PO number and area from each invoice's last usable line rows."""
    return _load_summarized_invoices(spark, sf_dir).selectExpr(
        "invoice_id",
        "last_matched.interface_source_code AS source_code",
        "line_po_number AS po_number",
        "line_area_number AS area_number",
    )


def invoice_encode_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each invoice's header amounts and bucket totals as signed-overpunch strings."""
    encoded_columns = (
        f"{expr} AS {name}" for name, expr in rules.encoded_amounts().items()
    )
    return _load_summarized_invoices(spark, sf_dir).selectExpr(
        "invoice_id", *encoded_columns
    )


def invoice_po_area_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's backfill PO and area under the single-value and maximum-value rules."""
    return backfill.build_backfill_report(
        *read_tables(spark, sf_dir, "invoice_headers", "invoice_lines")
    )


def invoice_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each eligible invoice's validation outcome and resulting status."""
    selected = selection.select_invoices(
        build_worksheet(*read_tables(spark, sf_dir, *EXTRACT_INPUTS)), REPROCESS
    )
    with_status = rules.decide_status(
        rules.seed(selected, CLOSING_TIME), REPROCESS, CLOSING_TIME
    )
    return with_status.selectExpr(
        "invoice_id", "start_status", "outcome", "sent_status", "inv_status_code"
    )


def invoice_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the completeness check on every stored, unflagged invoice that is still staged."""
    headers, line_rows, state = read_tables(spark, sf_dir, *EXTRACT_INPUTS)
    staged = headers.filter(all_not_null("region", "run_id")).select(*lines.STAGING_KEY)
    row_counts = staged.join(
        aggregate_by(line_rows, lines.STAGING_KEY, row_count="count(*)"),
        lines.STAGING_KEY,
        "left",
    )
    invoices = state.filter("error_flag <> 'Y'").join(
        row_counts.drop("run_id"), "invoice_id"
    )
    checked = checks.reset_incomplete_invoices(
        invoices, "true", REPROCESS.missing_po_text
    )
    return checked.selectExpr(
        "invoice_id", "problem", "sent_status", "error_flag", "error_desc"
    )


def backlog_region_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch each run's backlog into lists of 200 for re-querying the source system."""
    return backlog.build_region_lists(read_table(spark, sf_dir, "invoice_backlog"))
